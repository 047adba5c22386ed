-- DuckDB check. The listed deployments of scans that have a manifest, with their stages named.
SELECT
  o.* REPLACE (s.triplet_name AS triplet_name), as_of,
  coalesce(origin.stage_name, 'Unknown') AS source_stage,
  coalesce(goal.stage_name, 'Unknown') AS target_stage
FROM @operation_entries o
JOIN @scan_manifests s ON s.scan_id = o.scan_id
LEFT JOIN @stage_directory origin
  ON origin.scan_id = o.scan_id AND origin.stage_id = o.source_stage_id
LEFT JOIN @stage_directory goal ON goal.scan_id = o.scan_id AND goal.stage_id = o.target_stage_id
