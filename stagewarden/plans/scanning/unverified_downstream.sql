-- DuckDB check. Rule v4: the Test and Prod items of every scan that no recent deployment put there.
SELECT
  response_id, entry_pos, scan_id, triplet_name, stage, item_display_name, name_key, item_type,
  item_modified_at, item_modified_by, if(stage = 'Prod', 'CRITICAL', 'MEDIUM') AS v4_severity,
  'No deployment record in last 30 days — unverified origin in ' || stage AS v4_note
FROM @load_downstream_items i
WHERE NOT EXISTS (
  FROM @successful_steps d
  WHERE d.scan_id = i.scan_id AND d.name_key = i.name_key AND d.target_stage = i.stage)
