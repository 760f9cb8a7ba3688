-- The master table's figures over repaired order and return lines, beside the raw ones.
WITH received AS (
  SELECT o.order_line_id, k.style_key, o.seller_sku, o.ingested_at,
    COALESCE(
      CASE WHEN regexp_full_match(trim(o.final_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(trim(o.final_amount) AS DECIMAL(18,4)) END,
      CAST(0 AS DECIMAL(18,4))) AS net_gmv
  FROM order_export o LEFT JOIN key_vocab k ON k.raw_style_id IS NOT DISTINCT FROM o.style_id
),
lines AS (
  SELECT order_line_id, min(style_key) AS style_key, min(seller_sku) AS seller_sku, min(net_gmv) AS net_gmv
  FROM (SELECT *, rank() OVER (PARTITION BY order_line_id ORDER BY ingested_at DESC) AS place FROM received)
  WHERE place = 1 GROUP BY order_line_id
),
sku_styles AS (
  SELECT seller_sku, style_key AS sku_style FROM lines WHERE style_key <> '' GROUP BY seller_sku, style_key
  QUALIFY row_number() OVER (PARTITION BY seller_sku ORDER BY count(*) DESC, style_key) = 1
),
styled AS (
  SELECT order_line_id, net_gmv, CASE WHEN style_key = '' THEN COALESCE(sku_style, '') ELSE style_key END AS style_key
  FROM lines LEFT JOIN sku_styles USING (seller_sku)
),
usual AS (SELECT style_key, CAST(median(CAST(net_gmv AS DOUBLE)) AS DECIMAL(20,5)) AS price FROM styled WHERE net_gmv > 0 GROUP BY style_key),
repaired AS (
  SELECT order_line_id, style_key, CASE WHEN net_gmv >= 100 * price THEN price ELSE net_gmv END AS net_gmv
  FROM styled LEFT JOIN usual USING (style_key)
),
sent_back AS (
  SELECT return_line_id, min(style_key) AS style_key, min(order_line_id) AS order_line_id, min(units_returned) AS units
  FROM (SELECT *, rank() OVER (PARTITION BY return_line_id ORDER BY ingested_at DESC) AS place FROM returns)
  WHERE place = 1 GROUP BY return_line_id
),
returned AS (
  SELECT CASE WHEN b.style_key = '' THEN COALESCE(o.style_key, '') ELSE b.style_key END AS style_key, sum(b.units) AS units
  FROM sent_back b LEFT JOIN repaired o USING (order_line_id) GROUP BY 1
),
sold AS (SELECT style_key, count(*) AS orders, sum(net_gmv) AS gmv FROM repaired GROUP BY style_key),
raw AS (SELECT style_key, count(*) AS orders, sum(net_gmv) AS gmv FROM sales GROUP BY style_key)
SELECT c.style_id, c.style_key, COALESCE(s.orders, 0) AS orders, CAST(COALESCE(s.gmv, 0) AS DOUBLE) AS gmv, COALESCE(r.units, 0) AS units_returned,
  COALESCE(COALESCE(r.units, 0) / s.orders, 0) AS return_pct,
  CASE WHEN COALESCE(r.units, 0) / s.orders >= 0.35 THEN 'High Returns' ELSE '' END AS risk_flag,
  COALESCE(raw.orders, 0) AS raw_orders, CAST(COALESCE(raw.gmv, 0) AS DOUBLE) AS raw_gmv
FROM (SELECT DISTINCT style_id, style_key FROM catalog) c
LEFT JOIN sold s USING (style_key) LEFT JOIN returned r USING (style_key) LEFT JOIN raw USING (style_key)
