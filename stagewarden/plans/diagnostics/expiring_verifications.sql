-- DuckDB check. Items that rule v4 will flag soon only because their last deployment ages out.
SELECT
  triplet_name, stage, name_key, max(created_at) + INTERVAL 30 DAY AS expires_at,
  $hours(expires_at - scan_timestamp) AS hours_left,
  if(stage = 'Prod', 'CRITICAL', 'MEDIUM') AS coming_severity
FROM @deployment_evidence
GROUP BY triplet_name, stage, name_key, scan_timestamp
HAVING count(created_at) = count(*) AND expires_at < scan_timestamp + INTERVAL 7 DAY
