"""Diagnostic queries for findings and the DuckDB statements that validate them."""
