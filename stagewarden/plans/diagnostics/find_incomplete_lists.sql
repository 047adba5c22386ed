-- DuckDB check. Per scan and list, the ids that it holds and the expected ones that it lacks.
WITH scans AS (
  SELECT scan_id, triplet_name, verdict,
    row_number() OVER (PARTITION BY triplet_name ORDER BY as_of, scan_id) AS place
  FROM @validate_scans
), entries AS (
  SELECT scan_id, 'operations' AS list_name, unnest(entries).id AS id
  FROM (SELECT DISTINCT * FROM operation_pages WHERE http_status = 200)
  UNION ALL SELECT scan_id, 'commits', unnest(entries).commit_id
  FROM (SELECT DISTINCT * FROM commit_pages WHERE http_status = 200)
  UNION ALL SELECT scan_id, lower(stage) || '_items', unnest(entries).id
  FROM (SELECT DISTINCT * FROM item_pages WHERE http_status = 200 AND stage IN ('Test', 'Prod'))
), held AS (
  SELECT DISTINCT triplet_name, place, list_name, id FROM entries JOIN scans USING (scan_id)
), expected AS (
  SELECT s.scan_id, list_name, id
  FROM held earlier JOIN held later USING (triplet_name, list_name, id)
  JOIN scans s USING (triplet_name)
  WHERE earlier.place < s.place AND s.place < later.place
  UNION SELECT scan_id, 'operations', operation_id FROM operation_details
  UNION SELECT scan_id, 'commits', commit_id FROM commit_changes
), missing AS (
  SELECT scan_id, list_name, count(id) AS missing FROM (FROM expected EXCEPT FROM entries)
  GROUP BY ALL
), listed AS (
  SELECT scan_id, list_name, count(DISTINCT id) AS listed, count(*) - count(id) AS nameless
  FROM entries GROUP BY ALL
)
SELECT scan_id, list_name, triplet_name, verdict,
  coalesce(listed, 0) AS listed_ids, coalesce(nameless, 0) AS null_ids,
  coalesce(missing, 0) AS missing_ids, missing_ids > null_ids AS looks_incomplete
FROM (SELECT *, unnest(['operations', 'commits', 'test_items', 'prod_items']) AS list_name
      FROM scans)
LEFT JOIN listed USING (scan_id, list_name) LEFT JOIN missing USING (scan_id, list_name)
