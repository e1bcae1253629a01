"""Writers: idempotent batch folders and keyed upserts into partitioned Parquet."""
