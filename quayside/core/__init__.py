"""The core layer: dimensions and facts, derived from append-only staging."""
