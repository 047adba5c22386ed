-- DuckDB check. The JSON summary of every usable scan.
SELECT
  scan_id, triplet_name,
  to_json(struct_pack(
    scan_timestamp := strftime(scan_timestamp, '%Y-%m-%dT%H:%M:%S+00:00'), total_items_tracked,
    uncommitted_in_dev, total_violations, critical_violations, high_violations,
    promoted_while_dirty, direct_edits_in_test, direct_edits_in_prod, pending_promotion,
    git_sync_rate_pct))::VARCHAR AS summary_json,
  direct_edits_in_prod > 0 AS action_required
FROM @scan_summaries
