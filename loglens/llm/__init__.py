"""Operators that turn a text corpus into training data.

Each module holds one operator that takes DataFrames; ``jobs`` applies them to
the tables of a corpus folder.  Nothing outside this package depends on it.
"""
