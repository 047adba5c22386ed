-- DuckDB check. The latest successful promotion of each item to any stage, per scan.
SELECT
  scan_id, name_key, any_value(completed_at ORDER BY place) AS last_promoted_at,
  any_value(target_stage ORDER BY place, target_stage DESC) AS promoted_to_stage,
  any_value(source_stage ORDER BY place, source_stage DESC) AS promoted_from_stage,
  any_value(triggered_by ORDER BY place, triggered_by DESC) AS promoted_by,
  any_value(operation_id ORDER BY place) AS operation_id
FROM @ranked_steps
GROUP BY scan_id, name_key
