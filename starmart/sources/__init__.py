"""Source table definitions and I/O for Parquet, JDBC and CSV staging files."""
