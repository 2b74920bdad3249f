"""Reusable DataFrame operators: deduplication, top-k, TF-IDF, similarity and PageRank."""
