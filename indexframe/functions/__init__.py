"""Column expressions for months, numbers, codes, names, sheet headers and CSV text."""
