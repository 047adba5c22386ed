-- DuckDB check. The object type by workspace matrix, with row, column and grand totals.
SELECT
  object_type, workspace, grouping(object_type) = 1 AS all_types,
  grouping(workspace) = 1 AS all_workspaces, count(*) AS object_count
FROM inventory
GROUP BY CUBE (object_type, workspace)
