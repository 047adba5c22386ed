-- DuckDB check. Test and Prod items edited in place after their last deployment, which rule v4
-- misses.
SELECT
  response_id, entry_pos, triplet_name, stage, item_display_name, item_modified_by,
  item_modified_at, completed_at AS last_deployed_at,
  $hours(item_modified_at - completed_at) AS hours_after
FROM @current_items JOIN @last_promotion_by_stage USING (scan_id, name_key)
WHERE stage = target_stage AND item_modified_at > completed_at
