"""Load monitoring reports."""
