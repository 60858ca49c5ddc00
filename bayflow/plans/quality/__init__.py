"""Data quality checks for sensor faults and missing data."""
