"""Data sources and sinks: Parquet tables, CSV files, the store and databases."""
