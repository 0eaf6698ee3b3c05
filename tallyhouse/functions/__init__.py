"""Column expressions: cleaning rules, CSV record validation and small shared helpers."""
