-- DuckDB check. The findings that a database load holds.
SELECT * EXCLUDE (scan_id, name_key, v4_note)
  RENAME (deployed_to_test AS v4_last_deployed_test, deployed_to_prod AS v4_last_deployed_prod)
FROM @traced_findings
