"""Deduplication of documents, lines and passages."""
