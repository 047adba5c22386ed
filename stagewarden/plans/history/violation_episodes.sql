-- DuckDB check. How long each item stayed in violation, and which ones relapsed.
SELECT
  triplet_name, name_key,
  row_number() OVER (PARTITION BY triplet_name, name_key ORDER BY run)::INT AS episode,
  min(as_of) AS opened_at, last(next_as_of ORDER BY number) AS resolved_at, count(*) AS scans,
  arg_max(severity, weight) AS worst_severity,
  epoch_us(coalesce(resolved_at, max(as_of)) - opened_at) / 3600000000 AS hours_open
FROM (
  SELECT *, number - row_number() OVER (PARTITION BY triplet_name, name_key ORDER BY number) AS run
  FROM @worst_severities JOIN @usable_scans USING (scan_id))
GROUP BY triplet_name, name_key, run
