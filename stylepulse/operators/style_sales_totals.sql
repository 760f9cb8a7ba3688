-- Lifetime orders, GMV and first and last order per sales style key.
SELECT style_key, count(*) AS orders, CAST(sum(net_gmv) AS DOUBLE) AS gmv, min(order_ts) AS first_order_ts,
  max(order_ts) AS last_order_ts
FROM sales GROUP BY style_key
