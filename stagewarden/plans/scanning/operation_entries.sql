-- DuckDB check. Every entry of the distinct answered deployment lists, with its times parsed.
SELECT
  response_id, pos, scan_id, triplet_name, $utc(fetched_at) AS fetched_at, e.id AS operation_id,
  e.status AS operation_status, e.source_stage_id, e.target_stage_id,
  nullif(e.performed_by.id, '') AS performer_id, e.execution_start_time, e.execution_end_time,
  $time_text(e.execution_start_time) AS created_at,
  $time_text(e.execution_end_time) AS completed_at
FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS pos
      FROM (SELECT DISTINCT * FROM operation_pages WHERE http_status = 200))
