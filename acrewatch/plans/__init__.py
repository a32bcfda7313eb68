"""The batch jobs.

A job is a function of a session and a folder of input tables that returns a DataFrame. Jobs that store
results take an ``out_dir``, and those that look at observations a ``study``. The ``.sql`` file of a
job's name states its result plainly, for DuckDB; see :mod:`acrewatch.plain_sql`.
"""
