"""Domain-agnostic DataFrame operators. Callers specify which columns to use."""
