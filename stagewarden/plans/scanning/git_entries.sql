-- DuckDB check. Every entry of the distinct answered Git status pages, with its state.
SELECT
  scan_id, triplet_name, $utc(fetched_at) AS fetched_at, workspace_id, workspace_head,
  remote_commit_hash, e, $name_key(e.item_metadata.display_name) AS name_key,
  CASE
    WHEN coalesce(e.conflict_type, '') NOT IN ('', 'None') THEN 'Conflict'
    ELSE ['Committed', 'Uncommitted', 'NotInWorkspace', 'Conflict'][
      1 + (coalesce(e.workspace_change, '') <> '')::INT
        + 2 * (coalesce(e.remote_change, '') <> '')::INT]
  END AS state
FROM (SELECT *, unnest(changes) AS e
      FROM (SELECT DISTINCT * FROM git_status_pages WHERE http_status = 200))
