-- DuckDB check. Violations by type, largest first, with each type's share of the total.
SELECT
  violation_type, count(*) AS total_violations,
  100 * count(*) / (SELECT count(*) FROM violations) AS share_pct,
  row_number() OVER (ORDER BY count(*) DESC, violation_type NULLS LAST)::INT AS sort_order
FROM violations
GROUP BY violation_type
