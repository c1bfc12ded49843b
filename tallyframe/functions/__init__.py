"""Column expressions that follow data analysis conventions, using built-in Spark functions."""
