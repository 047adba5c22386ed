-- DuckDB check. Each distinct time text of the deployment and commit logs with its UTC reading, if
-- any.
SELECT source_field, raw_text, parsed_at, count(*) AS occurrences
FROM (
  SELECT 'execution_start_time', execution_start_time, created_at FROM @operation_entries
  UNION ALL SELECT 'execution_end_time', execution_end_time, completed_at FROM @operation_entries
  UNION ALL SELECT 'author_date', author_date, committed_at FROM @commit_entries
) texts(source_field, raw_text, parsed_at)
WHERE raw_text IS NOT NULL
GROUP BY ALL
