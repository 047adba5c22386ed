"""Report view queries and the DuckDB statements that validate them."""
