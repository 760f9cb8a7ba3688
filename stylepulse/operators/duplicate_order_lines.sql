-- Order lines in two or more export rows: copies, distinct raw versions, first and last arrival.
SELECT order_line_id, count(*) AS copies,
  count(DISTINCT (created_on, style_id, seller_sku, size, brand, final_amount)) AS versions,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM order_export GROUP BY order_line_id HAVING count(*) >= 2
