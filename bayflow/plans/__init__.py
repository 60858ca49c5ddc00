"""Batch jobs and reports, organised by subject area.

In each package, the modules operate on DataFrames, tables and paths. The ``queries`` module runs them against a
dataset directory, and the ``.sql`` files define the expected results of those queries in plain SQL.
"""
