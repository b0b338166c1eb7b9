"""Batch ingestion, validation and reconciliation of customer records on Apache Spark.

The package is organised into column expressions (``functions``), DataFrame transformations (``operators``),
readers and writers (``sources``, ``storage``), the pipelines that combine them (``jobs``, ``streaming``), and
built-in queries over a directory of tables (``plans``).
"""

__version__ = "0.2.0"
