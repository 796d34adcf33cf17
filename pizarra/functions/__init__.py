"""Column functions: casts, text cleaning, projections and hashing."""
