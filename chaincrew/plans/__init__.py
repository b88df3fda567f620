"""Batch jobs.

Each module contains DataFrame transformations and the jobs that run them on a directory of raw
feeds. The ``.sql`` file named after each job is the equivalent DuckDB query.
"""
