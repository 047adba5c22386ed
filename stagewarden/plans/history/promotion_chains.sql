-- DuckDB check. Chain of custody: each Prod promotion traced back, stage by stage, to its origin.
WITH RECURSIVE predecessors AS (
  SELECT triplet_name, name_key, later.operation_id AS origin_operation_id, earlier
  FROM @promotion_history later JOIN @promotion_history earlier USING (triplet_name, name_key)
  WHERE earlier.target_stage = later.source_stage AND earlier.completed_at < later.completed_at
  QUALIFY row_number() OVER (
    PARTITION BY triplet_name, name_key, later.operation_id
    ORDER BY earlier.completed_at DESC, earlier.operation_id DESC) = 1
), chains AS (
  SELECT triplet_name, operation_id, name_key, 1 AS hops, operation_id AS origin_operation_id,
    source_stage AS origin_stage, completed_at AS origin_at
  FROM @promotion_history WHERE target_stage = 'Prod'
  UNION ALL
  SELECT triplet_name, operation_id, name_key, hops + 1, earlier.operation_id,
    earlier.source_stage, earlier.completed_at
  FROM chains JOIN predecessors USING (triplet_name, name_key, origin_operation_id)
)
SELECT *, origin_stage = 'Dev' AS from_dev
FROM chains
QUALIFY hops = max(hops) OVER (PARTITION BY triplet_name, operation_id, name_key)
