"""Market basket analysis: association rules, frequent itemsets, and item and invoice similarity."""
