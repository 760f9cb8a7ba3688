-- The ten master styles with most lifetime orders, ties by style id (needs master_table).
SELECT CAST(row_number() OVER (ORDER BY orders DESC, style_id) AS BIGINT) AS rank,
  style_id, orders, gmv, return_pct, status, risk_flag
FROM master_table ORDER BY rank LIMIT 10
