"""Column expressions, and the NumPy routines that tasks apply to batches of portfolios."""
