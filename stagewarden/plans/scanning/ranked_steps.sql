-- DuckDB check. Successful steps, ranked from the latest deployment of their item.
SELECT *, dense_rank() OVER (
  PARTITION BY scan_id, name_key
  ORDER BY completed_at DESC NULLS LAST, operation_id DESC NULLS LAST) AS place
FROM @successful_steps
