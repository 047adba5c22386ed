-- DuckDB check. Each scan's verdict, faults and whether it is current.
WITH whole_lists AS (
  SELECT scan_id, list FROM @required_responses
  WHERE list IN ('git', 'items Test', 'items Prod', 'operations', 'commits')
  GROUP BY ALL HAVING count(*) = count(*) FILTER (http_status = 200)
), others AS (
  SELECT DISTINCT scan_id, response_id, http_status FROM role_pages
  UNION ALL SELECT DISTINCT scan_id, response_id, http_status FROM stage_lists
  UNION ALL SELECT DISTINCT scan_id, response_id, http_status FROM operation_details
  UNION ALL SELECT DISTINCT scan_id, response_id, http_status FROM commit_changes
), counted AS (
  SELECT
    *, (SELECT 5 - count(*) FROM whole_lists w WHERE w.scan_id = s.scan_id)::INT AS bad_lists,
    (SELECT count(*) FROM others o
     WHERE o.scan_id = s.scan_id AND http_status IS DISTINCT FROM 200) AS skipped_responses,
    scan_id NOT IN (SELECT scan_id FROM stage_lists WHERE http_status = 200) AS stages_missing
  FROM @scan_manifests s
)
SELECT
  scan_id, triplet_name, as_of,
  if(landed_at IS NULL, 'unfinished', if(bad_lists > 0, 'aborted', 'usable')) AS verdict,
  bad_lists, skipped_responses, stages_missing,
  verdict = 'usable' AND row_number() OVER (
    PARTITION BY triplet_name, verdict ORDER BY as_of DESC, scan_id DESC) = 1 AS is_current
FROM counted
