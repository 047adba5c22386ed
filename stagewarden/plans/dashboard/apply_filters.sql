-- DuckDB check. The violations that remain under slicer choices on both tables.
SELECT * REPLACE ($utc(detected_at) AS detected_at) FROM violations
WHERE violation_type IN ('UNSYNCED', 'ORPHANED_OBJECT')
  AND lower(object_name) IN (SELECT lower(object_name) FROM @filtered_inventory)
