-- DuckDB check. Each triplet's published scan once all manifests have arrived.
SELECT
  triplet_name, scan_id, scan_timestamp AS as_of, findings, total_violations, critical_violations
FROM @scan_summaries SEMI JOIN @current_scans USING (scan_id)
