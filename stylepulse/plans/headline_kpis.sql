-- Headline figures over [2024-12-01, 2024-12-31] and Active master styles (needs master_table).
WITH s AS (
  SELECT count(*) AS total_orders_30d, COALESCE(CAST(sum(net_gmv) AS DOUBLE), 0.0) AS total_gmv_30d
  FROM sales WHERE order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
),
r AS (SELECT COALESCE(sum(units_returned), 0.0) AS units FROM returns WHERE return_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'),
a AS (SELECT count(*) AS active_styles FROM master_table WHERE status = 'Active')
SELECT total_orders_30d, total_gmv_30d,
  CASE WHEN total_orders_30d <> 0 THEN units / total_orders_30d ELSE 0.0 END AS return_pct_30d,
  active_styles, '2024-12-01 to 2024-12-31' AS date_range
FROM s, r, a
