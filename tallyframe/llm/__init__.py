"""Operators that prepare a text corpus for training a language model.

All operators treat null text as empty, process each text without truncation, and return an empty
result for empty input. Functions that return documents preserve all input columns, regardless of
their names. Nothing else in the library depends on this package.
"""
