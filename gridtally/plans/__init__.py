"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write tables use a new temporary warehouse under ``spark.checkpoint.dir``. To keep
the tables, call the underlying job with your own warehouse.
"""
