-- DuckDB check. The inventory with its times in UTC.
SELECT * REPLACE ($utc(last_modified) AS last_modified) FROM inventory
