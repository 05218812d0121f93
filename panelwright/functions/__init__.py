"""Column expressions shared by the operators, implemented entirely with built-in Spark functions."""
