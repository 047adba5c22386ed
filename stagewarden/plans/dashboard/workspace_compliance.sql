-- DuckDB check. The compliance rate of each workspace stage.
WITH related AS (
  SELECT workspace, count(*) AS reports
  FROM violations v
  WHERE EXISTS (FROM inventory i
                WHERE i.workspace = v.workspace AND lower(i.object_name) = lower(v.object_name))
  GROUP BY ALL
)
SELECT
  workspace, total_objects, coalesce(reports, 0) AS total_violations,
  100 * (total_objects - total_violations) / total_objects AS compliance_rate
FROM (SELECT workspace, count(*) AS total_objects FROM inventory GROUP BY ALL)
LEFT JOIN related USING (workspace)
