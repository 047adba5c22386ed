"""Compliance dashboard queries and the DuckDB statements that validate them."""
