"""Prepare language model training data from a document corpus.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and process whole
documents. Nothing else in the library depends on this package.
"""
