"""Small frames for tests."""

from __future__ import annotations


def one_col(spark, values, name="t"):
    """A single string column frame built from ``values`` (None allowed)."""
    return spark.createDataFrame([(v,) for v in values], f"{name} string")
