-- Orders per sales style key in [2024-12-24, 2024-12-31] and [2024-12-17, 2024-12-23].
SELECT style_key,
  count(*) FILTER (WHERE order_date BETWEEN DATE '2024-12-24' AND DATE '2024-12-31') AS orders_recent,
  count(*) FILTER (WHERE order_date BETWEEN DATE '2024-12-17' AND DATE '2024-12-23') AS orders_prev
FROM sales GROUP BY style_key
