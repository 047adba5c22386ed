-- DuckDB check. The latest commit that touched each item, per scan.
SELECT
  scan_id, name_key, repo_item_name, commit_id AS last_commit_id, committed_by AS last_commit_by,
  committed_at AS last_commit_at, commit_msg AS last_commit_msg
FROM @commit_item_changes
QUALIFY row_number() OVER (
  PARTITION BY scan_id, name_key
  ORDER BY committed_at DESC NULLS LAST, response_id, entry_pos, change_pos) = 1
