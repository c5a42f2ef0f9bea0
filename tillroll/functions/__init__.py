"""Column expressions: parsing text, exact money arithmetic, calendar and text helpers."""
