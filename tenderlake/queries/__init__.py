"""Predefined queries: each takes a session and an input table folder and returns a flat DataFrame.

Queries run jobs from the other packages with the fixed parameters in `setup`. Jobs that write
output use a new folder under `spark.checkpoint.dir` and never modify the input.

Where a query can be expressed in SQL, its reference SQL is defined next to it as a constant of the
same name with a `_SQL` suffix. The SQL runs on DuckDB, over views named after the tables, and shares
only constants with the Spark code, so tests can compare the two implementations.
"""
