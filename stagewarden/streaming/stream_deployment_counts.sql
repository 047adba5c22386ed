-- DuckDB check. Distinct finished deployments per triplet and day.
SELECT
  triplet_name, completed_at::DATE AS end_date,
  count(DISTINCT operation_id) FILTER (operation_status = 'Succeeded') AS succeeded,
  count(DISTINCT operation_id) FILTER (operation_status = 'Failed') AS failed
FROM @operation_entries
WHERE operation_id IS NOT NULL AND operation_status IN ('Succeeded', 'Failed')
  AND completed_at IS NOT NULL
GROUP BY ALL
