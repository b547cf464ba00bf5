"""Operators that prepare text collections for training language models.

Each module holds one operator as a function from DataFrames to DataFrames;
``jobs`` applies them to a folder of tables.  Nothing outside this package
imports it.
"""
