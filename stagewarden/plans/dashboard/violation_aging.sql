-- DuckDB check. How long the recorded violations have been known, by triplet and type.
WITH cases AS (
  SELECT
    triplet_name, violation_type, count(*) AS n,
    ((SELECT epoch_us(max(detected_at)) FROM violations) - epoch_us(min(detected_at))) / 86400000000
      AS age
  FROM violations
  GROUP BY triplet_name, workspace, violation_type, lower(object_name)
)
SELECT
  triplet_name, violation_type, sum(n)::BIGINT AS reports, count(*) AS cases,
  count(*) - count(age) AS undated_cases, median(age) AS median_age_days, max(age) AS max_age_days
FROM cases
GROUP BY ALL
