"""Operators that turn a text corpus into training data for language models.

A *documents* table has ``doc_id`` and ``text`` columns and may have others. All operators treat null text as an empty
string and each row as a separate document, even if its ID is null or duplicated. Empty input produces an empty result
with the usual schema. No other part of the library imports this package.
"""
