"""Column expressions for JSON parsing, strict casts, date arithmetic, file names and fuel families."""
