-- DuckDB check. Separation of duties: Prod promotions made by the author of the item's latest
-- commit.
SELECT
  triplet_name, operation_id, name_key, triggered_by, completed_at, min(commit_id) AS commit_id,
  committed_at
FROM (
  FROM @promotion_history JOIN @merge_commit_log USING (triplet_name, name_key)
  WHERE target_stage = 'Prod' AND committed_at <= completed_at
  QUALIFY committed_at = max(committed_at) OVER (PARTITION BY triplet_name, operation_id, name_key))
WHERE lower(committed_by) = lower(triggered_by)
GROUP BY ALL
