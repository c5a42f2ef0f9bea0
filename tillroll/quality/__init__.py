"""Data quality checks for incoming invoice lines and stored tables."""
