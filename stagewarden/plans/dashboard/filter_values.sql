-- DuckDB check. The choices that the eight slicers offer.
SELECT 'inventory' AS table_name, 'triplet_name' AS column_name, triplet_name AS filter_value
FROM inventory
UNION SELECT 'inventory', 'workspace', workspace FROM inventory
UNION SELECT 'inventory', 'object_type', object_type FROM inventory
UNION SELECT 'inventory', 'has_violation', has_violation FROM @refresh_compliance_model
UNION SELECT 'violations', 'triplet_name', triplet_name FROM violations
UNION SELECT 'violations', 'workspace', workspace FROM violations
UNION SELECT 'violations', 'object_type', object_type FROM violations
UNION SELECT 'violations', 'violation_type', violation_type FROM violations
