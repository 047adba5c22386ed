-- DuckDB check. Items that reach Prod together, directly or through others: what a rollback would
-- touch.
WITH RECURSIVE members AS (
  SELECT triplet_name, name_key, operation_id FROM @promotion_history WHERE target_stage = 'Prod'
), labels(triplet_name, name_key, bundle_key) USING KEY (triplet_name, name_key) AS (
  SELECT DISTINCT triplet_name, name_key, name_key FROM members
  UNION ALL
  SELECT b.triplet_name, b.name_key, min(l.bundle_key)
  FROM labels l
  JOIN members a ON a.triplet_name = l.triplet_name AND a.name_key = l.name_key
  JOIN members b ON b.triplet_name = a.triplet_name AND b.operation_id = a.operation_id
  JOIN recurring.labels held ON held.triplet_name = b.triplet_name AND held.name_key = b.name_key
  WHERE l.bundle_key < held.bundle_key
  GROUP BY b.triplet_name, b.name_key
), bundles AS (
  SELECT triplet_name, bundle_key, count(DISTINCT name_key) AS bundle_items,
    count(DISTINCT operation_id) AS bundle_operations
  FROM members JOIN labels USING (triplet_name, name_key)
  GROUP BY ALL
)
SELECT * FROM labels JOIN bundles USING (triplet_name, bundle_key)
