-- DuckDB check. Whether an item was really uncommitted when it was promoted, rather than only now.
WITH witnessed AS (
  SELECT h.*, s.scan_id, s.as_of
  FROM @promotion_history h
  LEFT JOIN @usable_scans s ON s.triplet_name = h.triplet_name AND s.as_of <= h.completed_at
  WHERE target_stage IN ('Test', 'Prod')
  QUALIFY row_number() OVER (
    PARTITION BY h.triplet_name, operation_id, name_key ORDER BY s.number DESC) = 1
)
SELECT
  triplet_name, operation_id, name_key, target_stage, completed_at, scan_id,
  $hours(completed_at - as_of) AS evidence_age_hours,
  if(scan_id IS NULL, NULL, EXISTS (
    FROM @load_git_status g
    WHERE g.scan_id = w.scan_id AND g.name_key = w.name_key AND is_uncommitted)) AS was_dirty
FROM witnessed w
