"""Column expressions. All use built-in Spark functions, support batch and streaming, and never raise on bad data."""
