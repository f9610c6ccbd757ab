"""Reusable transformations that return DataFrames or `Change` objects without publishing tables."""
