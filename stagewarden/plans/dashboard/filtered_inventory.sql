-- DuckDB check. The inventory rows that remain under slicer choices: the other half of
-- apply_filters.
SELECT * FROM @refresh_compliance_model
WHERE workspace IN ('Test', 'Prod') AND object_type IN ('Report', 'Notebook')
  AND has_violation = 'Yes'
