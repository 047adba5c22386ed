-- DuckDB check. Per triplet and author: how many commit messages start with a ticket id.
SELECT
  triplet_name, lower(committed_by) AS author, count(*) AS commits,
  count(*) FILTER (regexp_matches(message, '^[A-Z][A-Z0-9]*-[0-9]+: [^\t-\r\x1c-\x1f\x{85}\p{Z}]'))
    AS compliant,
  100 * compliant / commits AS compliant_pct
FROM (
  FROM @commit_entries
  WHERE commit_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY triplet_name, commit_id
    ORDER BY fetched_at DESC, response_id DESC, entry_pos DESC) = 1)
GROUP BY triplet_name, author
