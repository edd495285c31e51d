"""DataFrame operators: each takes and returns DataFrames and works in batch and streaming."""
