"""Reusable DataFrame transformations, parameterized by keys, ordering and columns."""
