-- DuckDB check. The promotion log after all scans are merged.
SELECT * FROM @promotion_history
