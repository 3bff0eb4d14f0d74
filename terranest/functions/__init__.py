"""Column expressions for text, time and geometry, composed from Spark's built-in functions."""
