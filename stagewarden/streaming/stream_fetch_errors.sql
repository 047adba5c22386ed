-- DuckDB check. Distinct responses and their faults per half hour and kind.
SELECT
  time_bucket(INTERVAL 30 MINUTE, $utc(fetched_at)) AS window_start, kind, count(*) AS responses,
  count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
  count(*) FILTER (http_status IN (401, 403)) AS unauthorized,
  count(*) FILTER (http_status = 429) AS throttled,
  count(*) FILTER (http_status IS NULL) AS timed_out,
  count(*) FILTER (verdict = 'malformed') AS malformed
FROM @ingest_raw_responses
JOIN (SELECT DISTINCT response_id, fetched_at, http_status FROM raw_responses) USING (response_id)
GROUP BY ALL
