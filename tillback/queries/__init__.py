"""Built-in queries. Each takes a SparkSession and the path to a Parquet export.

Queries that write data use a new store under ``spark.checkpoint.dir`` and return the stored
result. Where a query can be expressed in SQL, the equivalent DuckDB statement is defined next to
it, and the tests compare the two results.
"""
