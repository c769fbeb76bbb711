"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, text is never truncated, empty input produces
empty output, and extra columns are ignored regardless of their names. Functions that filter or
rewrite documents preserve the input columns.

Nothing else in the library imports this package.
"""
