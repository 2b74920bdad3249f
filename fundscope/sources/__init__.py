"""Table sources with declared schemas (Parquet folders and JDBC)."""
