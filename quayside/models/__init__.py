"""Lightweight models trained on warehouse data."""
