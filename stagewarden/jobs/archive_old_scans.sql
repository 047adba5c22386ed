-- DuckDB check. The distinct rows per table and scan, with the tier that holds them.
WITH archived AS (
  SELECT s.scan_id FROM @scan_manifests s JOIN @current_scans c USING (triplet_name)
  WHERE (s.as_of, s.scan_id) < (c.as_of, c.scan_id)
    AND s.as_of < (SELECT max(as_of) FROM @scan_manifests) - INTERVAL 7 DAY
), landed(table_name, scan_id, id) AS (
  SELECT 'scan_runs', scan_id, scan_id FROM scan_runs
  UNION SELECT 'git_status_pages', scan_id, response_id FROM git_status_pages
  UNION SELECT 'item_pages', scan_id, response_id FROM item_pages
  UNION SELECT 'role_pages', scan_id, response_id FROM role_pages
  UNION SELECT 'stage_lists', scan_id, response_id FROM stage_lists
  UNION SELECT 'operation_pages', scan_id, response_id FROM operation_pages
  UNION SELECT 'operation_details', scan_id, response_id FROM operation_details
  UNION SELECT 'commit_pages', scan_id, response_id FROM commit_pages
  UNION SELECT 'commit_changes', scan_id, response_id FROM commit_changes
)
SELECT table_name, scan_id, if(scan_id IN (FROM archived), 'archive', 'live') AS tier, row_count
FROM (SELECT table_name, scan_id, count(*) AS row_count FROM landed GROUP BY ALL)
