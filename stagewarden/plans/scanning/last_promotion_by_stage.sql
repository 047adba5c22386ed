-- DuckDB check. The latest successful promotion of each item to each stage, per scan.
SELECT
  scan_id, name_key, target_stage, any_value(completed_at ORDER BY place) AS completed_at,
  any_value(triggered_by ORDER BY place, triggered_by DESC) AS triggered_by,
  any_value(source_stage ORDER BY place, source_stage DESC) AS source_stage,
  any_value(operation_id ORDER BY place) AS operation_id
FROM @ranked_steps
GROUP BY scan_id, name_key, target_stage
