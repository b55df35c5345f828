"""Column expressions and executor-side NumPy views of Arrow columns."""
