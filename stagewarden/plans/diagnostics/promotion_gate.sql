-- DuckDB check. Release gate: a triplet may promote only while Dev has no uncommitted item or
-- conflict.
WITH checked AS (
  SELECT triplet_name, scan_id, count(*) FILTER (git_sync_state = 'Uncommitted') AS "uncommitted",
    count(*) FILTER (git_sync_state = 'Conflict') AS conflicts
  FROM @current_scans LEFT JOIN @load_git_status USING (scan_id, triplet_name)
  GROUP BY ALL
)
SELECT *, if(scan_id IS NULL, 'no_data', if("uncommitted" > 0 OR conflicts > 0, 'block', 'allow'))
  AS decision
FROM (SELECT DISTINCT triplet_name FROM scan_runs) LEFT JOIN checked USING (triplet_name)
