-- DuckDB check. The newest commits of each scan's lookback window, ranked.
SELECT
  scan_id,
  row_number() OVER (PARTITION BY scan_id ORDER BY committed_at DESC, response_id, entry_pos)::INT
    AS commit_rank,
  s.triplet_name, commit_id, committed_by, committed_at
FROM @commit_entries JOIN @scan_manifests s USING (scan_id)
WHERE committed_at >= as_of - INTERVAL 30 DAY
QUALIFY commit_rank <= 500
