-- DuckDB check. Every Dev item of every scan, checked against rules v1 to v3.
SELECT
  scan_id, triplet_name, name_key, item_id, item_display_name, item_type, git_sync_state,
  last_modified_by, last_modified_at, last_commit_at, last_commit_by, last_commit_msg,
  if(last_modified_at > last_commit_at, $hours(last_modified_at - last_commit_at), NULL)
    AS drift_hours,
  last_promoted_at, promoted_to_stage, promoted_from_stage, promoted_by, operation_id,
  is_uncommitted AS v1_uncommitted_in_dev,
  is_uncommitted AND last_promoted_at IS NOT NULL AS v2_promoted_while_dirty,
  drift_hours IS NOT NULL AS v3_modified_after_commit,
  git_sync_state = 'Committed' AND last_commit_at IS NOT NULL
    AND (last_promoted_at IS NULL OR last_promoted_at < last_commit_at) AS pending_promotion
FROM @load_git_status
LEFT JOIN @last_promotion USING (scan_id, name_key)
LEFT JOIN @last_commit_per_item USING (scan_id, name_key)
