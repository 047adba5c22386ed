-- DuckDB check. Items that pass rule v4 although every step that deployed them failed.
SELECT triplet_name, stage, name_key, count(*) AS failed_steps, max(completed_at) AS last_attempt_at
FROM @deployment_evidence
GROUP BY ALL
HAVING count(*) = count(*) FILTER (item_deploy_status = 'Failed')
