"""Column expressions and header normalisation. All expressions use built-in Spark functions."""
