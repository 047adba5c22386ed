-- DuckDB check. Different items that share one name key, and so wrongly share their history.
SELECT
  triplet_name, coalesce(stage, 'Dev') AS stage, name_key, count(DISTINCT item_id) AS item_ids,
  count(DISTINCT nullif(replace(item_type, 'Synapse', ''), '')) AS item_types,
  count(DISTINCT item_display_name) AS spellings
FROM (FROM @load_git_status UNION ALL BY NAME FROM @load_downstream_items)
SEMI JOIN @current_scans USING (scan_id)
WHERE name_key <> ''
GROUP BY ALL
HAVING item_ids >= 2
