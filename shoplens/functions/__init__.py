"""Column expressions and helpers shared by the jobs (all built-in Spark functions)."""
