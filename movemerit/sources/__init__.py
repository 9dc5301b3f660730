"""Table sources and sinks: Parquet, workbooks, CSV and databases."""
