"""Operators that prepare language-model training data: search, packing, formatting, filters and deduplication."""
