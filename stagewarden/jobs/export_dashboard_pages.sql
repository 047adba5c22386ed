-- DuckDB check. The size of each dashboard extract.
SELECT 'executive_kpis' AS extract_name, count(*) AS row_count FROM @executive_kpis
UNION ALL SELECT 'workspace_compliance', count(*) FROM @workspace_compliance
UNION ALL SELECT 'violation_type_share', count(*) FROM @violation_type_share
UNION ALL SELECT 'violation_heatmap', count(*) FROM @violation_heatmap
UNION ALL SELECT 'triplet_health', count(*) FROM @triplet_health
UNION ALL SELECT 'violations_detail', count(*) FROM @violations_detail
UNION ALL SELECT 'inventory_kpis', count(*) FROM @inventory_kpis
UNION ALL SELECT 'environment_coverage', count(*) FROM @environment_coverage
UNION ALL SELECT 'object_distribution', count(*) FROM @object_distribution
UNION ALL SELECT 'inventory_detail', count(*) FROM @inventory_detail
UNION ALL SELECT 'filter_values', count(*) FROM @filter_values
