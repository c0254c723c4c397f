"""Analytical and operational reports. Each takes DataFrames and returns a DataFrame."""
