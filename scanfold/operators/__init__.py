"""Skew-tolerant DataFrame transformations. None of them requires all rows for a key to fit in a single task."""
