"""Cross-scan queries and the DuckDB statements that validate them."""
