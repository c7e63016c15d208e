"""Column expressions composed of built-in Spark functions."""
