"""License and PII detection. Documents are processed with Spark SQL functions only."""
