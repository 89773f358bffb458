"""Exact similarity search over embeddings."""
