-- DuckDB check. Every commit of an item once, as last sighted.
SELECT
  triplet_name, commit_id, name_key, committed_by, committed_at, commit_msg,
  min(as_of) OVER sightings AS first_seen_at
FROM @commit_item_changes JOIN @scan_manifests USING (scan_id, triplet_name)
WHERE name_key <> ''
WINDOW sightings AS (PARTITION BY triplet_name, commit_id, name_key)
QUALIFY row_number() OVER (
  sightings ORDER BY as_of DESC, scan_id DESC, response_id DESC, entry_pos DESC) = 1
