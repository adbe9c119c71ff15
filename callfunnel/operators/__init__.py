"""DataFrame operators: each takes conformed DataFrames and returns a DataFrame."""
