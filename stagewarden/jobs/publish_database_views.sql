-- DuckDB check. The rows of the seven report views, one below the other.
SELECT
  view_name, triplet_name, item_name, item_type, severity, drift_window, affected_stage, context,
  waiting_since, total_items_tracked, git_sync_rate_pct, stage, developer, total_violations,
  critical, operation_id, was_dirty_at_promotion, current_severity, violation_count, last_scan_at
FROM (
  SELECT 'violation_summary' AS view_name, * FROM @violation_summary
  UNION ALL BY NAME SELECT 'direct_edits_downstream' AS view_name, * FROM @direct_edits_downstream
  UNION ALL BY NAME SELECT 'pending_promotions' AS view_name, * FROM @pending_promotions
  UNION ALL BY NAME SELECT 'git_health_summary' AS view_name, * FROM @git_health_summary
  UNION ALL BY NAME SELECT 'violations_by_person' AS view_name, * FROM @violations_by_person
  UNION ALL BY NAME SELECT 'item_type_breakdown' AS view_name, * FROM @item_type_breakdown
  UNION ALL BY NAME
  SELECT 'deployment_ops_with_status' AS view_name, * FROM @deployment_ops_with_status
)
