-- DuckDB check. The findings of each triplet's current scan.
SELECT * FROM @detect_violations SEMI JOIN @current_scans USING (scan_id)
