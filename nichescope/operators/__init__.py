"""Reusable DataFrame transformations. They may checkpoint intermediate results, but never write output tables."""
