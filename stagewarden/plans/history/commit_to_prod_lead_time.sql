-- DuckDB check. How long each committed change waited to reach Test and Prod.
SELECT *, $hours(reached_test_at - committed_at) AS hours_to_test,
  $hours(reached_prod_at - committed_at) AS hours_to_prod
FROM (
  SELECT
    triplet_name, commit_id, name_key, committed_at,
    min(completed_at) FILTER (target_stage = 'Test' AND completed_at >= committed_at)
      AS reached_test_at,
    min(completed_at) FILTER (target_stage = 'Prod' AND completed_at >= committed_at)
      AS reached_prod_at
  FROM @merge_commit_log LEFT JOIN @promotion_history USING (triplet_name, name_key)
  WHERE committed_at IS NOT NULL
  GROUP BY ALL)
