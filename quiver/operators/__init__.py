"""Graph operators: plain functions from DataFrames to DataFrames.

Edge frames have columns ``src BIGINT, dst BIGINT`` and are bags: repeated
rows and self-loops are data, not noise, unless an operator says otherwise.
"""
