"""Column expressions: parsing, time arithmetic, mergeable statistics and number formatting."""
