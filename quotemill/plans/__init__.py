"""Batch jobs. Each takes ``(spark, data_dir)``, reads the input tables and returns a DataFrame.

Jobs that publish tables also take ``output_dir``, the warehouse root, which defaults to a new
directory on shared storage. Each module has a ``_sql`` counterpart with equivalent DuckDB queries.
"""
