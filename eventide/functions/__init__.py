"""Column expressions and registered user-defined functions."""
