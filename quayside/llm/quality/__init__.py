"""Text quality filtering, with and without labelled data."""
