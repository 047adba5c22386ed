-- DuckDB check. Each name ever seen uncommitted, and whether it still is.
WITH newest AS (
  SELECT triplet_name, last(scan_id ORDER BY fetched_at, scan_id) AS newest_scan_id
  FROM git_status_pages WHERE http_status = 200 GROUP BY ALL
)
SELECT
  triplet_name, name_key, min(fetched_at) AS first_dirty_at, max(fetched_at) AS last_dirty_at,
  count(DISTINCT scan_id) AS dirty_scans, bool_or(scan_id = newest_scan_id) AS still_dirty
FROM @git_entries JOIN newest USING (triplet_name)
WHERE state = 'Uncommitted' AND name_key <> ''
GROUP BY ALL
