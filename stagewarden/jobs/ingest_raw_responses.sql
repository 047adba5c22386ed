-- DuckDB check. The verdict and list length of every distinct raw response.
WITH kinds(kind, list_path, object_paths) AS (VALUES
  ('git_status', '$.changes', ['', '.itemMetadata', '.itemMetadata.itemIdentifier']),
  ('items', '$.value', ['']),
  ('role_assignments', '$.value', ['', '.principal']),
  ('stages', '$.stages', ['']),
  ('operations', '$.value', ['', '.performedBy']),
  ('operation_detail', '$.executionPlan.steps', ['', '.sourceAndTarget']),
  ('commits', '$.value', ['', '.author']),
  ('commit_changes', '$.changes', ['', '.item'])
), documents AS (
  SELECT *, if(json_valid(body), body, 'null') AS doc
  FROM (SELECT DISTINCT * FROM raw_responses) LEFT JOIN kinds USING (kind)
), misshapen AS (
  SELECT response_id
  FROM (SELECT *, unnest(object_paths) AS object_path FROM documents)
  WHERE json_type(doc) <> 'OBJECT'
    OR json_type(doc, list_path) NOT IN ('ARRAY', 'NULL')
    OR kind = 'operation_detail' AND json_type(doc, '$.executionPlan') NOT IN ('OBJECT', 'NULL')
    OR list_bool_or([
      json_type(doc, list_path || '[' || i || ']' || object_path) NOT IN ('OBJECT', 'NULL')
      FOR i IN range(json_array_length(doc, list_path)::BIGINT)])
), verdicts AS (
  SELECT *, CASE
    WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
    WHEN list_path IS NULL THEN 'unknown_kind'
    WHEN response_id IN (FROM misshapen) THEN 'malformed'
    ELSE 'accepted' END AS verdict
  FROM documents
)
SELECT
  response_id, scan_id, triplet_name, kind, verdict,
  if(verdict = 'accepted', coalesce(json_array_length(doc, list_path), 0), NULL)::INT AS entry_count
FROM verdicts
