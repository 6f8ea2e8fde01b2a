"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator takes a DataFrame
with ``doc_id`` (an integer) and ``text``, treats null text as empty, and does not truncate text.
Reports ignore all other columns and filters pass them through unchanged, regardless of their names.
"""
