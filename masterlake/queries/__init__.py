"""All jobs and reports, exposed as ``(spark, data_dir)`` functions over a directory of Parquet tables.

Jobs that write data use an isolated temporary lake, so they can run on a copy of the data without a deployment.
The ``sql`` directory contains equivalent DuckDB queries, which the tests use as reference results.
"""
