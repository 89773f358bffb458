"""Load landed files into staging tables and record every load attempt."""
