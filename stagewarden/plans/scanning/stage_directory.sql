-- DuckDB check. The name and position of each deployment stage id, per scan.
SELECT
  scan_id, e.id AS stage_id, (pos - 1)::INT AS stage_pos,
  coalesce(nullif(e.display_name, ''), ['Dev', 'Test', 'Prod'][pos], 'Stage' || (pos - 1))
    AS stage_name
FROM (SELECT *, unnest(stages) AS e, generate_subscripts(stages, 1) AS pos
      FROM stage_lists WHERE http_status = 200)
WHERE e.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY scan_id, e.id ORDER BY response_id DESC, pos DESC) = 1
