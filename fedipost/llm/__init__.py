"""Operators for preparing language-model training text: scanning, scoring, deduplication, packing."""
