"""Query plans: each function maps input DataFrames to a result DataFrame."""
