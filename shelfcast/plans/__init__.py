"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

They run the library's jobs and operators with the default calendar and options. Any output is written to a new
directory under ``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with DuckDB reference
queries, written independently of the Spark code; the tests compare their results.
"""
