-- DuckDB check. Prod promotions that no fresh Test promotion of the item came before.
SELECT *, if(last_test_at IS NULL, 'never_tested', 'not_retested') AS reason
FROM (
  SELECT
    triplet_name, p.operation_id, name_key, p.completed_at, p.triggered_by,
    max(o.completed_at) FILTER (o.target_stage = 'Test' AND o.completed_at <= p.completed_at)
      AS last_test_at,
    max(o.completed_at) FILTER (o.target_stage = 'Prod' AND o.completed_at < p.completed_at)
      AS previous_prod_at
  FROM @promotion_history p JOIN @promotion_history o USING (triplet_name, name_key)
  WHERE p.target_stage = 'Prod'
  GROUP BY ALL)
WHERE last_test_at IS NULL OR last_test_at <= previous_prod_at
