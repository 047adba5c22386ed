-- DuckDB check. Every entry of the distinct answered commit lists, with its date parsed.
SELECT
  response_id, (pos - 1)::INT AS entry_pos, scan_id, triplet_name, fetched_at, e.commit_id,
  e.author.email AS committed_by, e.author.date AS author_date,
  $time_text(e.author.date) AS committed_at, e.comment AS message
FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS pos
      FROM (SELECT DISTINCT * FROM commit_pages WHERE http_status = 200))
