-- DuckDB check. Per triplet, whether Dev is behind its Git branch, and since when.
WITH states AS (
  SELECT s.triplet_name, scan_id, as_of, workspace_head, remote_commit_hash,
    CASE WHEN coalesce(workspace_head, '') = '' OR coalesce(remote_commit_hash, '') = ''
      THEN 'unknown' WHEN workspace_head = remote_commit_hash THEN 'in_sync' ELSE 'behind' END
      AS head_state
  FROM @usable_scans s JOIN git_status_pages USING (scan_id)
  QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY response_id) = 1
), backwards AS (
  SELECT *, row_number() OVER newest_first AS age,
    bool_and(head_state = 'behind') OVER newest_first AS in_run
  FROM states
  WINDOW newest_first AS (PARTITION BY triplet_name ORDER BY as_of DESC, scan_id DESC)
), runs AS (
  SELECT triplet_name, count(*) FILTER (in_run) AS scans_behind,
    min(as_of) FILTER (in_run) AS behind_since
  FROM backwards GROUP BY ALL
)
SELECT triplet_name, scan_id, workspace_head, remote_commit_hash, head_state, scans_behind,
  behind_since, epoch_us(as_of - behind_since) / 3600000000 AS hours_behind
FROM backwards JOIN runs USING (triplet_name)
WHERE age = 1
