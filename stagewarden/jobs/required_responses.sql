-- DuckDB check. The responses of the lists that a scan must have whole.
SELECT scan_id, 'git' AS list, http_status FROM git_status_pages
UNION ALL SELECT scan_id, 'items ' || stage, http_status FROM item_pages
UNION ALL SELECT scan_id, 'operations', http_status FROM operation_pages
UNION ALL SELECT scan_id, 'commits', http_status FROM commit_pages
