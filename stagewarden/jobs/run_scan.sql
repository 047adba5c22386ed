-- DuckDB check. The summary of each triplet's current scan.
SELECT * EXCLUDE (findings) FROM @scan_summaries SEMI JOIN @current_scans USING (scan_id)
