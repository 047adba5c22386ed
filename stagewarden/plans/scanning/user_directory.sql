-- DuckDB check. The readable name of each user id, per scan.
SELECT
  scan_id, e.principal.id AS user_id,
  coalesce(nullif(e.principal.user_principal_name, ''), nullif(e.principal.display_name, ''),
    e.principal.id) AS user_name
FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS pos
      FROM role_pages WHERE http_status = 200)
WHERE e.principal.id <> ''
QUALIFY row_number() OVER (
  PARTITION BY scan_id, e.principal.id
  ORDER BY list_position(['Dev', 'Test', 'Prod'], stage) NULLS LAST, response_id, pos) = 1
