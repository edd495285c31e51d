"""Writers: console, partitioned Parquet tables, per-batch outputs and keyed upserts."""
