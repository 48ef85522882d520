"""Readers and writers for saved timeline pages and post CSV files."""
