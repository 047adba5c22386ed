-- DuckDB check. Each owner's open violations, worst first.
WITH violations AS (
  SELECT *, 'Dev' AS stage, last_modified_by AS edited_by FROM @current_findings
  WHERE v1_uncommitted_in_dev OR v2_promoted_while_dirty OR v3_modified_after_commit
  UNION ALL SELECT *, 'Test', v4_test_modified_by FROM @current_findings WHERE v4_direct_edit_test
  UNION ALL SELECT *, 'Prod', v4_prod_modified_by FROM @current_findings WHERE v4_direct_edit_prod
), people AS (
  SELECT triplet_name, stage, v.name_key, severity,
    list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], severity) AS level,
    nullif($name_key(edited_by), '') AS editor,
    nullif($name_key(c.last_commit_by), '') AS committer
  FROM violations v LEFT JOIN @last_commit_per_item c
    ON c.scan_id = v.scan_id AND c.name_key = v.name_key AND c.name_key <> ''
), owned AS (
  SELECT coalesce(editor, committer, 'Unknown') AS owner, triplet_name, stage, name_key,
    count(editor) AS edits, arg_min(severity, level) AS severity, min(level) AS worst,
    count(*) AS findings
  FROM people GROUP BY ALL
)
SELECT owner, triplet_name, stage, name_key,
  if(edits > 0, 'editor', if(owner = 'Unknown', 'none', 'commit')) AS owner_source,
  severity, findings,
  row_number() OVER (PARTITION BY owner ORDER BY worst, triplet_name, stage, name_key) AS priority
FROM owned
