"""Reports composed from the operators: pure functions from DataFrames to DataFrames."""
