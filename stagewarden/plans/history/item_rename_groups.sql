-- DuckDB check. The names that one item has had, linked through any chain of renames.
WITH RECURSIVE members AS (
  SELECT DISTINCT triplet_name, name_key, item_id
  FROM (FROM @load_git_status UNION ALL BY NAME FROM @load_downstream_items)
  WHERE name_key <> '' AND item_id <> ''
), labels(triplet_name, name_key, group_key) USING KEY (triplet_name, name_key) AS (
  SELECT DISTINCT triplet_name, name_key, name_key FROM members
  UNION ALL
  SELECT b.triplet_name, b.name_key, min(l.group_key)
  FROM labels l
  JOIN members a ON a.triplet_name = l.triplet_name AND a.name_key = l.name_key
  JOIN members b ON b.triplet_name = a.triplet_name AND b.item_id = a.item_id
  JOIN recurring.labels held ON held.triplet_name = b.triplet_name AND held.name_key = b.name_key
  WHERE l.group_key < held.group_key
  GROUP BY b.triplet_name, b.name_key
)
SELECT *, count(*) OVER (PARTITION BY triplet_name, group_key) AS group_size FROM labels
