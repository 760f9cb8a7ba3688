-- Lifetime units returned and units per order per style key, keys of either side.
WITH o AS (SELECT style_key, count(*) AS orders FROM sales GROUP BY style_key),
u AS (SELECT style_key, sum(units_returned) AS units FROM returns GROUP BY style_key)
SELECT COALESCE(o.style_key, u.style_key) AS style_key, COALESCE(o.orders, 0) AS orders,
  COALESCE(u.units, 0.0) AS units_returned,
  CASE WHEN COALESCE(o.orders, 0) > 0 THEN COALESCE(u.units, 0.0) / o.orders ELSE 0.0 END AS return_pct
FROM o FULL OUTER JOIN u ON o.style_key = u.style_key
