-- Orders per (style_key, sku) in [2024-11-01, 2024-12-31] and their share of the style's orders.
SELECT style_key, sku, orders, orders / sum(orders) OVER (PARTITION BY style_key) AS share
FROM (
  SELECT style_key, sku, count(*) AS orders FROM sales
  WHERE order_date BETWEEN DATE '2024-11-01' AND DATE '2024-12-31' AND sku IS NOT NULL
  GROUP BY style_key, sku
)
