-- DuckDB check. The violation records, showing whether each object exists in Dev and in Git.
SELECT
  v.triplet_name, v.workspace, v.object_name, v.object_type, v.violation_type, v.sync_state,
  if(bool_or(i.exists_in_dev), '✓', '✗') AS exists_in_dev,
  if(bool_or(i.exists_in_git), '✓', '✗') AS exists_in_git
FROM violations v
LEFT JOIN inventory i
  ON i.triplet_name = v.triplet_name AND lower(i.object_name) = lower(v.object_name)
GROUP BY ALL
