"""Table sinks with upserts and idempotent writes, backed by plain Parquet on any shared file system."""
