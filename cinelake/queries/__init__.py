"""Query entry points. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir` unless one is specified.
"""
