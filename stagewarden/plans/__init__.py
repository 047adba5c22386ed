"""Read-only queries: each takes a SparkSession and a data directory and returns a DataFrame."""
