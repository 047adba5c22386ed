-- DuckDB check. The cause of each rule v4 finding: a real bypass, a set-up fault or an old
-- deployment.
SELECT triplet_name, stage, name_key, item_rows, CASE
  WHEN name_key = '' THEN 'no_name'
  WHEN NOT EXISTS (FROM @stage_directory s WHERE s.scan_id = u.scan_id AND stage_name = stage)
    THEN 'stage_not_defined'
  WHEN EXISTS (FROM @load_deployment_steps d
               WHERE d.scan_id = u.scan_id AND d.name_key = u.name_key AND target_stage = stage)
    THEN 'not_succeeded'
  WHEN EXISTS (FROM @promotion_history h
               WHERE h.triplet_name = u.triplet_name AND h.name_key = u.name_key
                 AND target_stage = stage AND completed_at <= as_of)
    THEN 'deployed_earlier'
  WHEN EXISTS (FROM @last_promotion p WHERE p.scan_id = u.scan_id AND p.name_key = u.name_key)
    THEN 'other_stage_only'
  ELSE 'no_record' END AS cause
FROM (
  SELECT scan_id, triplet_name, as_of, stage, name_key, count(*) AS item_rows
  FROM @unverified_downstream JOIN @current_scans USING (scan_id, triplet_name)
  GROUP BY ALL) u
