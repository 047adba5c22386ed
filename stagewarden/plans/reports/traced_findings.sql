-- DuckDB check. Current findings with the last deployment to each stage that flags them.
SELECT
  *,
  (SELECT max(completed_at) FROM @promotion_history h
   WHERE f.v4_direct_edit_test AND h.triplet_name = f.triplet_name AND h.name_key = f.name_key
     AND target_stage = 'Test' AND completed_at <= f.scan_timestamp) AS deployed_to_test,
  (SELECT max(completed_at) FROM @promotion_history h
   WHERE f.v4_direct_edit_prod AND h.triplet_name = f.triplet_name AND h.name_key = f.name_key
     AND target_stage = 'Prod' AND completed_at <= f.scan_timestamp) AS deployed_to_prod
FROM @current_findings f
