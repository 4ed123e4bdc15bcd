"""DataFrame transforms. Each takes and returns DataFrames and never collects."""
