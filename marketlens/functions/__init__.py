"""Column-level rules, all built from Spark's native expressions."""
