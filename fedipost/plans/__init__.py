"""Runnable jobs over a folder of tables: each takes (spark, base, options) and returns a DataFrame."""
