-- DuckDB check. The reported orphans in Test and Prod, checked against what the inventory says.
WITH listed AS (
  SELECT triplet_name, workspace, lower(object_name) AS object_key, count(*) AS listed_rows,
    count(*) FILTER (exists_in_dev OR exists_in_git) = 0 AS orphan
  FROM inventory GROUP BY ALL
), reported AS (
  SELECT triplet_name, workspace, lower(object_name) AS object_key, count(*) AS reported_rows
  FROM violations WHERE violation_type = 'ORPHANED_OBJECT' GROUP BY ALL
)
SELECT
  triplet_name, workspace, object_key, coalesce(listed_rows, 0) AS inventory_rows,
  coalesce(reported_rows, 0) AS reports,
  CASE
    WHEN orphan THEN if(reports > 0, 'confirmed', 'unreported')
    WHEN inventory_rows = 0 THEN 'not_in_inventory'
    ELSE 'contradicted'
  END AS outcome
FROM listed FULL JOIN reported USING (triplet_name, workspace, object_key)
WHERE workspace IN ('Test', 'Prod') AND triplet_name IS NOT NULL AND object_key IS NOT NULL
  AND (orphan OR reports > 0)
