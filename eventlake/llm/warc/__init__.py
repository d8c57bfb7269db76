"""Read and write WARC web archives (ISO 28500), either uncompressed or with one gzip member per record.

Tasks open files through Arrow filesystems, so directories must be accessible to both Spark and Arrow.
"""
