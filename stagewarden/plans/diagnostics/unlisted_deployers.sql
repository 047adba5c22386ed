-- DuckDB check. People who deployed to a workspace in which they hold no role.
SELECT
  o.triplet_name, target_stage, performer_id, user_name,
  count(DISTINCT operation_id) AS operations, max(created_at) AS last_started_at
FROM @scanned_operations o
JOIN @current_scans c ON c.scan_id = o.scan_id
LEFT JOIN @user_directory u ON u.scan_id = o.scan_id AND u.user_id = o.performer_id
WHERE operation_id IS NOT NULL AND performer_id IS NOT NULL AND target_stage IN ('Test', 'Prod')
  AND (SELECT bool_and(http_status IS NOT DISTINCT FROM 200) FROM role_pages r
       WHERE r.scan_id = o.scan_id AND r.stage = target_stage)
  AND NOT EXISTS (
    FROM (SELECT scan_id, stage, unnest(entries) AS e FROM role_pages) r
    WHERE r.scan_id = o.scan_id AND r.stage = target_stage AND e.principal.id = performer_id)
GROUP BY ALL
