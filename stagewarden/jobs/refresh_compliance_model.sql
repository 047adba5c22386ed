-- DuckDB check. The inventory with a mark on every row that has a violation.
SELECT *, if(EXISTS (
  FROM violations v
  WHERE v.triplet_name = i.triplet_name AND lower(v.object_name) = lower(i.object_name)
), 'Yes', 'No') AS has_violation
FROM @inventory_rows i
