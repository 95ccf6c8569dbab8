"""Batch jobs. Each takes DataFrames and an output folder, and returns its stored result."""
