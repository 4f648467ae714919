"""Reading and writing: Parquet input folders, catalog tables, CSV folders, SQL dumps."""
