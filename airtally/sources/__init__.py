"""I/O layer: table definitions, Parquet tables and delivered CSV files."""
