-- DuckDB check. Per triplet: how much of Dev is present in Test and in Prod.
SELECT
  triplet_name, count(*) FILTER (exists_in_dev) AS in_dev,
  count(*) FILTER (exists_in_test) AS in_test, count(*) FILTER (exists_in_prod) AS in_prod,
  100 * in_test / nullif(in_dev, 0) AS test_coverage_pct,
  100 * in_prod / nullif(in_dev, 0) AS prod_coverage_pct
FROM inventory
GROUP BY triplet_name
