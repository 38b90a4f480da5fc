"""General-purpose DataFrame operators that stay distributed regardless of key skew."""
