"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface over DataFrames; ``jobs`` applies them to a
folder of tables. Nothing outside this package depends on it.
"""
