"""Storage I/O for input tables, the warehouse, scratch space and databases."""
