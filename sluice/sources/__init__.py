"""Table schemas, readers and the partitioned Parquet warehouse."""
