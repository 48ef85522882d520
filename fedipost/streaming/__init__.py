"""Structured Streaming versions of collection, cleaning and counting."""
