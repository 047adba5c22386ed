-- DuckDB check. The newest usable scan of each triplet.
SELECT scan_id, triplet_name, as_of FROM @validate_scans WHERE is_current
