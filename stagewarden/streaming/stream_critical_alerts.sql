-- DuckDB check. One alert per usable scan with critical findings.
SELECT
  scan_id, triplet_name, scan_timestamp AS as_of,
  count(*) FILTER (severity = 'CRITICAL') AS critical_violations,
  count(DISTINCT name_key) FILTER (severity = 'CRITICAL') AS critical_names,
  count(*) FILTER (is_violation) AS total_violations
FROM @detect_violations
GROUP BY ALL
HAVING critical_violations > 0
