-- DuckDB check. Per scan: how many deployments it found, and how many of their rows lack an item
-- name.
SELECT
  s.scan_id, s.triplet_name, count(DISTINCT operation_id) AS operations,
  count(item_display_name) AS named_rows,
  count(d.scan_id) - count(item_display_name) AS unnamed_rows
FROM @scan_manifests s LEFT JOIN @load_deployment_steps d ON d.scan_id = s.scan_id
GROUP BY ALL
