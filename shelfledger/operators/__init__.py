"""General-purpose DataFrame operators that stay distributed on skewed data."""
