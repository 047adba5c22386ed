-- DuckDB check. Every listed deployment once, as last sighted.
SELECT
  triplet_name, operation_id, operation_status, source_stage, target_stage, performer_id,
  created_at, completed_at, min(as_of) OVER sightings AS first_seen_at,
  max(as_of) OVER sightings AS last_seen_at
FROM @scanned_operations
WHERE operation_id IS NOT NULL
WINDOW sightings AS (PARTITION BY triplet_name, operation_id)
QUALIFY row_number() OVER (
  sightings ORDER BY as_of DESC, scan_id DESC, response_id DESC, pos DESC) = 1
