-- Sales and return totals for dates on or after 2024-12-01, future dates included.
WITH s AS (
  SELECT count(*) AS total_orders, COALESCE(CAST(sum(net_gmv) AS DOUBLE), 0.0) AS total_gmv
  FROM sales WHERE order_date >= DATE '2024-12-01'
),
r AS (
  SELECT COALESCE(sum(units_returned), 0.0) AS total_returns,
    COALESCE(sum(units_returned) FILTER (WHERE is_rto), 0.0) AS rto_qty,
    COALESCE(sum(units_returned) FILTER (WHERE NOT is_rto), 0.0) AS return_qty
  FROM returns WHERE return_date >= DATE '2024-12-01'
)
SELECT total_orders, total_gmv, total_returns,
  CASE WHEN total_orders <> 0 THEN total_returns / total_orders ELSE 0.0 END AS return_pct,
  rto_qty, return_qty,
  CASE WHEN total_returns <> 0 THEN rto_qty / total_returns ELSE 0.0 END AS rto_pct,
  CAST(30 AS BIGINT) AS window_days, '2024-12-01 to 2024-12-31' AS date_range
FROM s, r
