-- DuckDB check. The inventory rows behind a selection of violations.
SELECT * FROM @inventory_rows i
WHERE EXISTS (
  FROM violations v
  WHERE v.triplet_name = i.triplet_name AND lower(v.object_name) = lower(i.object_name)
    AND v.violation_type = 'ORPHANED_OBJECT' AND v.workspace IN ('Test', 'Prod'))
