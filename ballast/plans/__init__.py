"""Pipelines that chain operators to turn input tables into allocations and published tables."""
