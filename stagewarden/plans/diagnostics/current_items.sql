-- DuckDB check. The Test and Prod items of each triplet's current scan.
SELECT * FROM @load_downstream_items SEMI JOIN @current_scans USING (scan_id)
