"""Report entry points, each taking a SparkSession and a directory of Parquet tables.

A plan reads its tables, runs an operator or job with the standard parameters and returns the
result. Intermediate job output is written to a new directory under ``spark.checkpoint.dir``.
"""
