-- DuckDB check. Every path changed within each scan's lookback window, attributed to an item.
WITH paths AS (
  SELECT scan_id, commit_id, unnest(changes) AS e, generate_subscripts(changes, 1) AS pos
  FROM (SELECT * FROM commit_changes WHERE http_status = 200
        QUALIFY row_number() OVER (PARTITION BY scan_id, commit_id ORDER BY response_id DESC) = 1)
), folders AS (
  SELECT *, [part FOR part IN string_split(e.item.path, '/') IF part <> ''][1] AS folder FROM paths
)
SELECT
  response_id, entry_pos, (pos - 1)::INT AS change_pos, scan_id, s.triplet_name, commit_id,
  committed_by, committed_at, left(coalesce(message, ''), 200) AS commit_msg,
  split_part(folder, '.', 1) AS repo_item_name, $name_key(repo_item_name) AS name_key
FROM @commit_entries
JOIN @scan_manifests s USING (scan_id)
JOIN folders USING (scan_id, commit_id)
WHERE folder IS NOT NULL AND (committed_at IS NULL OR committed_at >= as_of - INTERVAL 30 DAY)
