-- DuckDB check. The named steps of deployments that succeeded.
SELECT * FROM @load_deployment_steps WHERE operation_status = 'Succeeded' AND name_key <> ''
