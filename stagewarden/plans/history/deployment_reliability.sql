-- DuckDB check. Weekly deployment frequency, failure rate and time to recover, per triplet and
-- stage.
WITH operations AS (
  SELECT *, (
    SELECT min(fix.created_at) FROM @merge_deployment_log fix
    WHERE o.operation_status = 'Failed' AND fix.operation_status = 'Succeeded'
      AND fix.triplet_name = o.triplet_name AND fix.target_stage = o.target_stage
      AND fix.created_at > o.created_at) AS fixed_at
  FROM @merge_deployment_log o
  WHERE created_at IS NOT NULL
)
SELECT
  triplet_name, target_stage, date_trunc('week', created_at)::DATE AS week_start,
  count(*) AS operations, count(*) FILTER (operation_status = 'Succeeded') AS succeeded,
  count(*) FILTER (operation_status = 'Failed') AS failed,
  100 * failed / nullif(succeeded + failed, 0) AS failure_rate_pct, count(fixed_at) AS recovered,
  avg($hours(fixed_at - created_at)) AS mean_recovery_hours
FROM operations
GROUP BY triplet_name, target_stage, week_start
