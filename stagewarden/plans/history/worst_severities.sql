-- DuckDB check. The worst severity of each violating name in each scan.
SELECT scan_id, name_key, arg_max(severity, weight) AS severity, max(weight) AS weight
FROM (SELECT *, list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], severity) AS weight
      FROM @detect_violations WHERE is_violation)
GROUP BY scan_id, name_key
