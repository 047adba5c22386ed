-- DuckDB check. The findings of every usable scan: each item with its rule flags and severity.
WITH subjects AS (
  FROM @dev_item_flags
  UNION ALL BY NAME
  SELECT
    scan_id, triplet_name, name_key, item_display_name, item_type, 'Unknown' AS git_sync_state,
    false AS v1_uncommitted_in_dev, false AS v2_promoted_while_dirty,
    false AS v3_modified_after_commit, false AS pending_promotion
  FROM @unverified_downstream ANTI JOIN @dev_item_flags USING (scan_id, name_key)
  QUALIFY row_number() OVER (
    PARTITION BY scan_id, name_key ORDER BY stage = 'Prod', response_id, entry_pos) = 1
), last_items AS (
  FROM @unverified_downstream
  QUALIFY row_number() OVER (
    PARTITION BY scan_id, name_key, stage ORDER BY response_id DESC, entry_pos DESC) = 1
)
SELECT
  f.*, t.stage IS NOT NULL AS v4_direct_edit_test, p.stage IS NOT NULL AS v4_direct_edit_prod,
  t.item_modified_at AS v4_test_modified_at, t.item_modified_by AS v4_test_modified_by,
  p.item_modified_at AS v4_prod_modified_at, p.item_modified_by AS v4_prod_modified_by,
  v1_uncommitted_in_dev OR v2_promoted_while_dirty OR v3_modified_after_commit
    OR v4_direct_edit_test OR v4_direct_edit_prod AS is_violation,
  if(v4_direct_edit_prod, 'CRITICAL', ['NONE', 'LOW', 'MEDIUM', 'MEDIUM', 'HIGH', 'HIGH', 'HIGH'][
    1 + v1_uncommitted_in_dev::INT + v3_modified_after_commit::INT
      + 2 * (v2_promoted_while_dirty::INT + v4_direct_edit_test::INT)]) AS severity,
  s.as_of AS scan_timestamp, coalesce(p.v4_note, t.v4_note) AS v4_note
FROM subjects f
JOIN @usable_scans s ON s.scan_id = f.scan_id
LEFT JOIN last_items t ON t.scan_id = f.scan_id AND t.name_key = f.name_key AND t.stage = 'Test'
LEFT JOIN last_items p ON p.scan_id = f.scan_id AND p.name_key = f.name_key AND p.stage = 'Prod'
