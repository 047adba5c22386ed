-- DuckDB check. Triplets ranked by violations, with their most frequent type and compliance rate.
WITH per_triplet AS (
  SELECT
    triplet_name, sum(reports)::BIGINT AS total_violations,
    any_value(violation_type ORDER BY reports DESC, violation_type) AS top_violation_type
  FROM (SELECT triplet_name, violation_type, count(*) AS reports FROM violations GROUP BY ALL)
  GROUP BY triplet_name
), sized AS (
  SELECT *, (SELECT count(*) FROM inventory) AS everything,
    (SELECT count(*) FROM inventory i WHERE i.triplet_name = t.triplet_name) AS own
  FROM per_triplet t
)
SELECT
  triplet_name, total_violations, top_violation_type,
  100 * (everything - total_violations) / nullif(everything, 0) AS compliance_rate,
  100 * (own - total_violations) / nullif(own, 0) AS triplet_compliance_rate
FROM sized
