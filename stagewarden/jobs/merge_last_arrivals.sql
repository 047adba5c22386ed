-- DuckDB check. Each item's last arrival in Test and Prod by the current scan, and any later ones.
WITH arrivals AS (
  SELECT DISTINCT triplet_name, name_key, target_stage, completed_at, scan_id,
    coalesce(completed_at <= as_of, false) AS by_then
  FROM @promotion_history LEFT JOIN @current_scans USING (triplet_name)
  WHERE target_stage IN ('Test', 'Prod')
)
SELECT triplet_name, name_key, target_stage, completed_at, scan_id
FROM arrivals
QUALIFY NOT by_then OR completed_at = max(completed_at) OVER (
  PARTITION BY triplet_name, name_key, target_stage, by_then)
