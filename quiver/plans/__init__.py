"""End-to-end jobs: each binds a folder of Parquet tables to the operators.

Every job is a function ``(spark, folder) -> DataFrame``; jobs that write
files take an optional output folder and otherwise use a fresh folder below
the session's shared checkpoint folder.  Module-level ``*_SQL`` constants
state the same results in plain SQL over the tables (as views named after
them); the test suite runs them in DuckDB to check the Spark plans.
"""
