"""Prepare training data from a text corpus: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Operators
that annotate documents preserve all other columns, but overwrite any that share a name with an
output column.
"""
