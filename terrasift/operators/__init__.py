"""DataFrame operators: each takes DataFrames (and a Territory) and returns a DataFrame."""
