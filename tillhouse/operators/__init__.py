"""General-purpose DataFrame operations that stay distributed under heavy key skew."""
