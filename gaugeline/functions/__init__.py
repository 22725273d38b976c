"""Column expressions composed from Spark's built-in functions, plus one NumPy equivalent."""
