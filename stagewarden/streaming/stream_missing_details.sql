-- DuckDB check. The listed deployments with no detail response within half an hour.
SELECT DISTINCT scan_id, operation_id, fetched_at AS listed_at
FROM @operation_entries o
WHERE operation_id IS NOT NULL
  AND (created_at IS NULL OR created_at >= fetched_at - INTERVAL 30 DAY)
  AND NOT EXISTS (
    FROM operation_details d
    WHERE d.http_status = 200 AND d.scan_id = o.scan_id AND d.operation_id = o.operation_id
      AND $utc(d.fetched_at) BETWEEN o.fetched_at AND o.fetched_at + INTERVAL 30 MINUTE)
