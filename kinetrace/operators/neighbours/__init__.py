"""Exact and approximate nearest-neighbour search over the rows of a DataFrame."""
