-- DuckDB check. The full inventory, with each object's violation type or Clean.
SELECT i.*, coalesce(min(v.violation_type), 'Clean') AS violation_flag
FROM @inventory_rows i
LEFT JOIN violations v
  ON v.triplet_name = i.triplet_name AND lower(v.object_name) = lower(i.object_name)
GROUP BY ALL
