"""Weighted graph algorithms implemented as iterative joins and aggregations."""
