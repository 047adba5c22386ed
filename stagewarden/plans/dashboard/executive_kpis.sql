-- DuckDB check. The headline cards: objects, violations, critical orphans and compliance rate.
SELECT *, 100 * (total_objects - total_violations) / nullif(total_objects, 0) AS compliance_rate
FROM (
  SELECT
    (SELECT count(*) FROM inventory) AS total_objects, count(*) AS total_violations,
    count(*) FILTER (violation_type = 'ORPHANED_OBJECT' AND workspace IN ('Test', 'Prod'))
      AS critical_orphans
  FROM violations)
