"""Models trained on order, stock and purchase history."""
