-- DuckDB check. The scan manifests with their times in UTC.
SELECT scan_id, triplet_name, $utc(as_of) AS as_of, $utc(landed_at) AS landed_at FROM scan_runs
