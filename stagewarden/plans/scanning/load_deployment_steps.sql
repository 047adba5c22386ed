-- DuckDB check. Every item deployed within each scan's lookback window, with people and stages
-- named.
WITH steps AS (
  SELECT scan_id, operation_id, true AS present, unnest(execution_plan.steps) AS step
  FROM (SELECT * FROM operation_details WHERE http_status = 200
        QUALIFY row_number() OVER (
          PARTITION BY scan_id, operation_id ORDER BY response_id DESC) = 1)
)
SELECT
  o.scan_id, triplet_name, o.operation_id, operation_status, source_stage, target_stage,
  coalesce(user_name, performer_id) AS triggered_by, created_at, completed_at,
  step.source_and_target.source_item_id AS item_id,
  step.source_and_target.source_item_display_name AS item_display_name,
  if(present, $name_key(item_display_name), NULL) AS name_key,
  if(present, replace(coalesce(step.source_and_target.item_type, ''), 'Synapse', ''), NULL)
    AS item_type,
  step.status AS item_deploy_status, step.pre_deployment_diff_state AS pre_deployment_state
FROM @scanned_operations o
LEFT JOIN steps d ON d.scan_id = o.scan_id AND d.operation_id = o.operation_id
LEFT JOIN @user_directory u ON u.scan_id = o.scan_id AND u.user_id = o.performer_id
WHERE created_at IS NULL OR created_at >= as_of - INTERVAL 30 DAY
