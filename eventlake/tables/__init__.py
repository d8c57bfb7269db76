"""Table management on plain Parquet: catalog registration, clones, row-level changes, sandboxes and maintenance jobs."""
