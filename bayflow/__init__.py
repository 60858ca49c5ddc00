"""Spark jobs that ingest, store and analyse car park availability data."""

__version__ = "0.1.0"
