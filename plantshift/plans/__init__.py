"""Batch jobs. Each takes a SparkSession and a data directory, and returns its main result as a DataFrame.

Jobs that write output also take a ``warehouse`` directory, which defaults to a temporary directory that lasts for the
lifetime of the Spark application. Each module has a companion ``<module>_sql`` with DuckDB reference queries for its
exactly specified results, which the tests compare against the job output.
"""
