"""Models fitted on the purchase history."""
