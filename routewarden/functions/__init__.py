"""Column expressions: line splitting, number conversion, codes, geometry and statistics."""
