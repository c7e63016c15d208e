"""End-to-end jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that also write output accept an ``output_dir``, which defaults to a new location under the shared
checkpoint directory. Each ``*_sql`` module holds DuckDB reference queries for the jobs in its sibling module;
the tests compare job results against them.
"""
