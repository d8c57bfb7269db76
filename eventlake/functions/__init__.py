"""Column expressions built from native Spark functions. All support batch and streaming and never raise on bad data."""
