"""Operators that turn raw web text into training data for language models.

Every document operator reads ``doc_id`` and ``text`` and ignores all other columns, regardless of
name. Null text is treated as an empty string. Nothing else in the library imports this package.
"""
