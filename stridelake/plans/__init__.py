"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Each module has a companion `*_sql` module with equivalent DuckDB queries, used as the reference in
tests. Plans that maintain tables store them in a new directory under `spark.checkpoint.dir`.
"""
