-- DuckDB check. The successful steps that verify each current Test or Prod name.
SELECT i.*, created_at, completed_at, item_deploy_status
FROM (SELECT DISTINCT scan_id, triplet_name, stage, name_key, scan_timestamp FROM @current_items) i
JOIN @successful_steps d
  ON d.scan_id = i.scan_id AND d.name_key = i.name_key AND d.target_stage = i.stage
