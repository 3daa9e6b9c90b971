"""Column expressions for JSON parsing, JSON comparison and match rules."""
