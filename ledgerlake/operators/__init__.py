"""Reusable DataFrame transformations. Each takes and returns DataFrames; none reads or writes files."""
