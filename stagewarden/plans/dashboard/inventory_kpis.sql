-- DuckDB check. The inventory page's five cards, overall and with each single triplet selected.
WITH cards AS (
  SELECT
    grouping(triplet_name) = 1 AS is_total, triplet_name, count(*) AS total_objects,
    count(*) FILTER (exists_in_dev) AS objects_in_dev,
    count(*) FILTER (exists_in_git) AS git_backed,
    count(*) FILTER (sync_state = 'Synced' AND exists_in_dev AND exists_in_test AND exists_in_prod)
      AS fully_synced
  FROM inventory
  GROUP BY ROLLUP (triplet_name)
), related AS (
  SELECT n.triplet_name
  FROM (SELECT DISTINCT triplet_name, lower(object_name) AS name FROM inventory) n
  JOIN violations v ON lower(v.object_name) = n.name
)
SELECT *, if(is_total, (SELECT count(*) FROM violations), (
  SELECT count(*) FROM related r WHERE r.triplet_name IS NOT DISTINCT FROM c.triplet_name
)) AS total_violations
FROM cards c
