"""Operators that turn a large text corpus into training data for language models.

Most take a DataFrame of *documents* with an integer ``doc_id`` and a string ``text``. Other columns
are ignored or passed through regardless of name. A column added by an operator overwrites any
existing column with the same name. Nothing else in the library depends on this package.
"""
