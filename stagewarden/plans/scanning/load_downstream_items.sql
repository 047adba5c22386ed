-- DuckDB check. Every Test and Prod item of every scan, from all pages of the item lists.
SELECT
  response_id, (pos - 1)::INT AS entry_pos, scan_id, s.triplet_name, workspace_id, stage,
  e.id AS item_id, e.display_name AS item_display_name, $name_key(e.display_name) AS name_key,
  e.type AS item_type, $time_text(e.modified_date_time) AS item_modified_at,
  e.modified_by AS item_modified_by, as_of AS scan_timestamp
FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS pos
      FROM (SELECT DISTINCT * FROM item_pages WHERE http_status = 200))
JOIN @scan_manifests s USING (scan_id)
WHERE stage IN ('Test', 'Prod')
