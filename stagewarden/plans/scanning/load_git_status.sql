-- DuckDB check. Every Dev item of every scan, classified by its state against Git.
SELECT
  scan_id, s.triplet_name, e.item_metadata.item_identifier.object_id AS item_id,
  e.item_metadata.display_name AS item_display_name, name_key,
  replace(coalesce(e.item_metadata.item_type, ''), 'Synapse', '') AS item_type,
  state AS git_sync_state, state = 'Uncommitted' AS is_uncommitted,
  e.modified_by AS last_modified_by, $time_text(e.modified_date_time) AS last_modified_at,
  workspace_head AS workspace_version, remote_commit_hash AS remote_version, workspace_id,
  as_of AS scan_timestamp
FROM @git_entries JOIN @scan_manifests s USING (scan_id)
