-- DuckDB check. The triplet by violation type matrix, with colour bands.
SELECT *, ['0', '1-3', '1-3', '1-3', '4+'][
  1 + least(COLUMNS('^(unsynced|orphaned_object|uncommitted_promotion|other_types)$'), 4)
] AS "\1_band"
FROM (
  SELECT
    triplet_name, count(*) FILTER (violation_type = 'UNSYNCED') AS unsynced,
    count(*) FILTER (violation_type = 'ORPHANED_OBJECT') AS orphaned_object,
    count(*) FILTER (violation_type = 'UNCOMMITTED_PROMOTION') AS uncommitted_promotion,
    count(*) - unsynced - orphaned_object - uncommitted_promotion AS other_types
  FROM violations
  GROUP BY triplet_name)
