-- DuckDB check. Every successful item promotion that any scan has seen, beyond a single scan's
-- window.
SELECT triplet_name, operation_id, name_key, source_stage, target_stage, completed_at, triggered_by
FROM @successful_steps JOIN @scan_manifests USING (scan_id, triplet_name)
WHERE operation_id IS NOT NULL AND completed_at IS NOT NULL AND target_stage <> 'Unknown'
QUALIFY row_number() OVER (
  PARTITION BY triplet_name, operation_id, name_key
  ORDER BY as_of DESC, scan_id DESC, completed_at DESC, target_stage DESC, source_stage DESC,
    triggered_by DESC NULLS LAST) = 1
