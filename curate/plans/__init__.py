"""Predefined queries over a directory of customer tables (see :class:`curate.sources.tables.Tables`).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job use a new scratch
directory and return the job's output, so the source tables are never modified.

Each module has a companion ``*_sql`` module that defines the same results in plain DuckDB SQL. These statements
serve as a readable specification of the queries, and the tests compare the two.
"""
