"""Jobs that modify a store or a database: loads, merges, exports and repairs."""
