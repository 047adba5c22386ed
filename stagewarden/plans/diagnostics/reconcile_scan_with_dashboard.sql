-- DuckDB check. Test and Prod objects on which the scans and the dashboard's files disagree.
WITH mentions(source, triplet_name, stage, name_key) AS (
  SELECT 'scan', triplet_name, stage, name_key FROM @current_items
  UNION SELECT 'unverified', triplet_name, stage, name_key
    FROM @unverified_downstream SEMI JOIN @current_scans USING (scan_id)
  UNION SELECT 'inventory', triplet_name, workspace, $name_key(object_name) FROM inventory
  UNION SELECT 'violations', triplet_name, workspace, $name_key(object_name) FROM violations
)
SELECT
  triplet_name, stage, name_key, bool_or(source = 'scan') AS in_scan,
  bool_or(source = 'inventory') AS in_inventory, bool_or(source = 'unverified') AS scan_flagged,
  bool_or(source = 'violations') AS dashboard_flagged
FROM mentions SEMI JOIN @current_scans USING (triplet_name)
WHERE stage IN ('Test', 'Prod') AND name_key <> ''
GROUP BY ALL
HAVING in_scan <> in_inventory OR scan_flagged <> dashboard_flagged
