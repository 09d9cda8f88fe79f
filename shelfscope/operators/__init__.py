"""Table-level jobs: each takes DataFrames and returns a DataFrame, never collecting rows."""
