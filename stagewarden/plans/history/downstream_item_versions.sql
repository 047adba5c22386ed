-- DuckDB check. When Test and Prod items appeared, changed name or type, and vanished.
WITH listed AS (
  FROM @load_downstream_items JOIN @usable_scans USING (scan_id, triplet_name)
  WHERE item_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY scan_id, stage, item_id ORDER BY response_id, entry_pos) = 1
), runs AS (
  SELECT
    triplet_name, stage, item_id, first(scan_id ORDER BY number) AS first_scan_id,
    item_display_name, item_type, min(as_of) AS valid_from,
    last(next_as_of ORDER BY number) AS valid_to, last(next_scan_id ORDER BY number) AS ended_by
  FROM (SELECT *, number - row_number() OVER (
          PARTITION BY triplet_name, stage, item_id, item_display_name, item_type ORDER BY number
        ) AS run FROM listed)
  GROUP BY triplet_name, stage, item_id, item_display_name, item_type, run
)
SELECT r.* EXCLUDE (ended_by),
  if(ended_by IS NULL, NULL, if(l.scan_id IS NULL, 'removed', 'changed')) AS end_reason
FROM runs r
LEFT JOIN listed l ON l.scan_id = r.ended_by AND l.stage = r.stage AND l.item_id = r.item_id
