-- DuckDB check. The findings per usable scan and severity.
SELECT scan_id, severity, triplet_name, scan_timestamp, count(*) AS findings
FROM @detect_violations
GROUP BY ALL
