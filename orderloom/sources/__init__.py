"""Order schemas and the readers for Parquet, CSV and JSON input."""
