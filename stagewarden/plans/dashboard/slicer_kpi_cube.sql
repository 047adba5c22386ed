-- DuckDB check. The cards, precomputed for every single-value combination of three inventory
-- slicers.
WITH selections AS (
  SELECT
    workspace, object_type, has_violation, grouping(workspace) = 1 AS all_workspaces,
    grouping(object_type) = 1 AS all_types, grouping(has_violation) = 1 AS all_has_violation,
    count(*) AS total_objects, list(DISTINCT lower(object_name)) AS object_names
  FROM @refresh_compliance_model
  GROUP BY CUBE (workspace, object_type, has_violation)
  HAVING count(*) > 0
), counted AS (
  SELECT s.* EXCLUDE (name), count(v.object_name) AS related
  FROM (SELECT * EXCLUDE (object_names), unnest(object_names) AS name FROM selections) s
  LEFT JOIN violations v ON lower(v.object_name) = s.name
  GROUP BY ALL
), cards AS (
  SELECT * EXCLUDE (related), if(
    all_workspaces AND all_types AND all_has_violation, (SELECT count(*) FROM violations), related
  ) AS total_violations
  FROM counted
)
SELECT *, 100 * (total_objects - total_violations) / total_objects AS compliance_rate FROM cards
