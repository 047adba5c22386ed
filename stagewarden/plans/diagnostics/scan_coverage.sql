-- DuckDB check. Triplets whose audit has silently gone stale, for instance through an expired
-- token.
SELECT
  s.triplet_name, count(*) AS scans, count(*) FILTER (verdict = 'usable') AS usable_scans,
  c.as_of AS last_usable_at,
  epoch_us((SELECT max(as_of) FROM @scan_manifests) - c.as_of) / 3600000000 AS hours_stale,
  count(*) FILTER (c.scan_id IS NULL OR (s.as_of, s.scan_id) > (c.as_of, c.scan_id))
    AS failed_since,
  last(s.scan_id ORDER BY s.as_of, s.scan_id)
    IN (SELECT scan_id FROM @required_responses WHERE http_status = 401) AS token_expired
FROM @validate_scans s LEFT JOIN @current_scans c ON c.triplet_name = s.triplet_name
GROUP BY s.triplet_name, c.as_of
