"""Writers: table versions, CSV, JSON lines and message documents, day-partitioned Parquet."""
