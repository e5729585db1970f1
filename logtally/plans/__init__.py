"""Predefined queries over a data directory (see :mod:`logtally.sources.tables`).

Each query is a function of ``(spark, data_dir)`` that composes library operators with the settings of a
standard report. Queries that write output use their optional ``output_dir``, or else scratch space under
``spark.checkpoint.dir``, and return the data they read back. Where the result can be expressed in SQL,
the query has an independent DuckDB reference statement that the tests compare it against.
"""
