"""Reports on sales, customers, prices and returns."""
