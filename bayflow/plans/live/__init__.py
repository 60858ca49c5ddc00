"""Batch jobs that create, populate, validate and query the live table."""
