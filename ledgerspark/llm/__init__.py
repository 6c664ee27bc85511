"""Operators that turn a text corpus into training data.

Each module holds one operator as functions from DataFrames to DataFrames; ``jobs`` applies them
to a folder of tables. Nothing else in the library imports this subpackage.

Text operators that need arrays of word hashes run numpy over Arrow batches (``words``); the
others are built-in DataFrame expressions.
"""
