-- DuckDB check. Which scan each fact table holds per triplet after all usable scans are published.
WITH sizes AS (
  SELECT table_name, scan_id, count(*) AS row_count
  FROM (
    SELECT 'fact_git_status_current' AS table_name, scan_id FROM @load_git_status
    UNION ALL SELECT 'fact_downstream_items_current', scan_id FROM @load_downstream_items
    UNION ALL SELECT 'fact_deployment_ops_current', scan_id FROM @load_deployment_steps
    UNION ALL SELECT 'fact_violations_current', scan_id FROM @detect_violations)
  GROUP BY ALL
)
SELECT table_name, triplet_name, scan_id, row_count, NOT is_current AS is_stale
FROM sizes JOIN @validate_scans USING (scan_id)
WHERE verdict = 'usable'
QUALIFY row_number() OVER (
  PARTITION BY table_name, triplet_name ORDER BY as_of DESC, scan_id DESC) = 1
