"""Operators for preparing language-model training data.

Each module holds one operator: a general function on DataFrames, and a job
``(spark, folder) -> DataFrame`` that applies it to a whole table.
"""
