-- The first ten conformed sales rows by order line, then arrival.
SELECT order_line_id, order_ts, style_id, style_key, sku, net_gmv, ingested_at
FROM sales ORDER BY order_line_id, ingested_at LIMIT 10
