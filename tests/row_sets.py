"""Comparing DataFrames by their rows."""

from __future__ import annotations

from collections import Counter


def as_set(df, *cols):
    """Rows of ``df`` (optionally projected) as a multiset of tuples."""
    frame = df.select(*cols) if cols else df
    return Counter(tuple(r) for r in frame.collect())
