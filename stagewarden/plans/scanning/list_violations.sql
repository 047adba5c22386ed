-- DuckDB check. The violating items of each triplet's current scan, with the note that explains
-- rule v4.
SELECT
  triplet_name, item_display_name, item_type, severity, v1_uncommitted_in_dev,
  v2_promoted_while_dirty, v4_direct_edit_test, v4_direct_edit_prod, pending_promotion, v4_note
FROM @current_findings
WHERE is_violation
