-- DuckDB check. Open violations across all triplets, day by day.
WITH represented AS (
  SELECT scan_date, s.*
  FROM (SELECT DISTINCT as_of::DATE AS scan_date FROM @usable_scans)
  JOIN @scan_summaries s ON s.scan_timestamp::DATE <= scan_date
  QUALIFY row_number() OVER (
    PARTITION BY scan_date, triplet_name ORDER BY scan_timestamp DESC, scan_id DESC) = 1
)
SELECT *, total_violations - lag(total_violations) OVER (ORDER BY scan_date) AS violations_change
FROM (
  SELECT scan_date, count(*) AS triplets, sum(findings)::BIGINT AS findings,
    sum(total_violations)::BIGINT AS total_violations,
    sum(critical_violations)::BIGINT AS critical_violations
  FROM represented
  GROUP BY scan_date)
