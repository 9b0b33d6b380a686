"""Column expressions shared by the parsers and reports (no UDFs)."""
