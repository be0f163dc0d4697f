"""Column -> Column helpers built only from Spark's built-in expressions (no Python UDFs)."""
