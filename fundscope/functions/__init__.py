"""Column expressions for text handling and scores."""
