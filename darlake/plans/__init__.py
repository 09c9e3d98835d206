"""End-to-end jobs. Each takes a SparkSession and a directory of Parquet tables.

Jobs that write output also accept ``out_dir``, which defaults to a new directory under the
session's ``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference queries for the
corresponding job module, and the tests compare their results.
"""
