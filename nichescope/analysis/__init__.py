"""Analyses over the clean tables and marts. Each takes DataFrames and returns a DataFrame."""
