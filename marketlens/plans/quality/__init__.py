"""Data quality checks for the returns reports and their source tables."""
