"""Column expressions, all made of built-in functions."""
