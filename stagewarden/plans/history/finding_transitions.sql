-- DuckDB check. What opened, was resolved, escalated or eased from one scan to the next.
WITH earlier AS (
  SELECT next_scan_id AS scan_id, name_key, severity, weight
  FROM @worst_severities JOIN @usable_scans USING (scan_id)
), compared AS (
  SELECT scan_id, name_key, a.severity AS was, b.severity AS became, b.weight - a.weight AS rise
  FROM earlier a FULL JOIN @worst_severities b USING (scan_id, name_key)
)
SELECT
  c.scan_id, name_key, triplet_name, s.scan_id AS previous_scan_id, next_as_of AS as_of,
  coalesce(was, 'NONE') AS previous_severity, coalesce(became, 'NONE') AS severity,
  CASE WHEN was IS NULL THEN 'opened' WHEN became IS NULL THEN 'resolved'
       WHEN rise > 0 THEN 'escalated' ELSE 'eased' END AS transition
FROM compared c JOIN @usable_scans s ON s.next_scan_id = c.scan_id
WHERE was IS DISTINCT FROM became
