"""Reading and writing tables: Parquet snapshots, JDBC and JSON documents."""
