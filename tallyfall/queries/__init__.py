"""Predefined queries. Each takes a Spark session and a directory of raw tables, and returns a DataFrame.

Queries that write tables accept an ``output_dir``, which defaults to a new directory under the session's
``spark.checkpoint.dir``.
"""
