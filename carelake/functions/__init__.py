"""Column expressions used by the operators (all built-in Spark functions)."""
