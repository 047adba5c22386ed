-- DuckDB check. The figures of every usable scan; the rate goes half to even in integer arithmetic.
WITH git AS (
  SELECT s.scan_id, count(g.scan_id) AS tracked, count(*) FILTER (is_uncommitted) AS dirty
  FROM @usable_scans s LEFT JOIN @load_git_status g ON g.scan_id = s.scan_id
  GROUP BY ALL
), rates AS (
  SELECT *, 1000 * (tracked - dirty) // greatest(tracked, 1) AS tenths,
    2 * (1000 * (tracked - dirty) % greatest(tracked, 1)) AS twice_the_rest
  FROM git
)
SELECT
  s.triplet_name, s.scan_id, as_of AS scan_timestamp, tracked AS total_items_tracked,
  dirty AS uncommitted_in_dev, count(*) FILTER (is_violation) AS total_violations,
  count(*) FILTER (severity = 'CRITICAL') AS critical_violations,
  count(*) FILTER (severity = 'HIGH') AS high_violations,
  count(*) FILTER (v2_promoted_while_dirty) AS promoted_while_dirty,
  count(*) FILTER (v4_direct_edit_test) AS direct_edits_in_test,
  count(*) FILTER (v4_direct_edit_prod) AS direct_edits_in_prod,
  count(*) FILTER (f.pending_promotion) AS pending_promotion,
  (tenths + (twice_the_rest + tenths % 2 > tracked)::INT) / 10 AS git_sync_rate_pct,
  count(f.scan_id) AS findings
FROM @usable_scans s
JOIN rates r ON r.scan_id = s.scan_id
LEFT JOIN @detect_violations f ON f.scan_id = s.scan_id
GROUP BY ALL
