-- Master styles with return rate at least 0.35, ranked by rate then style id (needs master_table).
SELECT CAST(row_number() OVER (ORDER BY return_pct DESC, style_id) AS BIGINT) AS rank,
  style_id, orders, units_returned, return_pct, status
FROM master_table WHERE return_pct >= 0.35
