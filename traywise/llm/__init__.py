"""Operators that turn a raw text corpus into training data for language models.

Each operator has its own module and takes and returns DataFrames. ``queries`` applies them to the
tables in a data directory. Nothing else in the library depends on this package.
"""
