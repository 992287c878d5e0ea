"""The jobs, grouped by domain. Every function maps DataFrames to a DataFrame."""
