"""Corpus operator tests based on brute-force references, round trips or held-out labels."""
