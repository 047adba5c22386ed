-- DuckDB check. How many Test and Prod items rule v4 would flag under other lookback windows.
SELECT triplet_name, stage, lookback_days, count(*) AS item_rows, count(*) FILTER (NOT EXISTS (
  FROM @successful_steps d
  WHERE d.scan_id = i.scan_id AND d.name_key = i.name_key AND d.target_stage = i.stage
    AND (created_at IS NULL OR created_at >= scan_timestamp - to_days(lookback_days))
)) AS unverified_rows
FROM (SELECT *, unnest([7, 14, 21, 30]) AS lookback_days FROM @current_items) i
GROUP BY triplet_name, stage, lookback_days
