-- Sales facts dated in [2024-12-01, 2024-12-31].
SELECT order_line_id, order_date, style_key, sku, net_gmv
FROM sales WHERE order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
