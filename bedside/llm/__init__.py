"""Operators for preparing language-model training text: filters, near-duplicates, packing, tokens."""
