-- DuckDB check. Object names behind many violations across all triplets, such as a shared template.
SELECT lower(object_name) AS object_key, count(*) AS estimated_violations
FROM violations
WHERE object_name IS NOT NULL
GROUP BY object_key
HAVING 500 * count(*) >= (SELECT count(object_name) FROM violations)
