"""Column expressions shared by the operators. They use only Spark built-in functions."""
