-- Orders with the newest list price live at their time.
WITH listed AS (
  SELECT style_key, live_ts, max(mrp) AS mrp FROM catalog
  WHERE mrp > 0 AND live_ts IS NOT NULL AND style_key <> '' GROUP BY ALL
)
SELECT s.order_line_id, s.order_ts, s.style_key, s.net_gmv, l.mrp AS list_price,
       CASE WHEN s.net_gmv > 0 THEN 1 - CAST(s.net_gmv AS DOUBLE) / CAST(l.mrp AS DOUBLE) END AS discount
FROM sales s ASOF LEFT JOIN listed l ON s.style_key = l.style_key AND s.order_ts >= l.live_ts
