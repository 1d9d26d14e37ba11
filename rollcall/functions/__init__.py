"""Column expressions, implemented using only built-in Spark functions."""
