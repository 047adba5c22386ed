"""Queries for each audit step and the DuckDB statements that validate them."""
