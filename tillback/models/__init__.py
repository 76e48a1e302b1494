"""Models trained on historical shop data."""
