-- Watchlist for as-of day T = 2024-12-31: recent [T-7, T], previous [T-14, T-8],
-- over the conformed CTEs sales, returns and catalog.
WITH styles AS (SELECT DISTINCT style_id, style_key FROM catalog),
first_order AS (SELECT style_key, min(order_ts) AS first_ts FROM sales GROUP BY style_key),
s AS (
  SELECT style_key,
    count(*) FILTER (WHERE order_date BETWEEN DATE '2024-12-24' AND DATE '2024-12-31') AS recent,
    count(*) FILTER (WHERE order_date BETWEEN DATE '2024-12-17' AND DATE '2024-12-23') AS prev
  FROM sales GROUP BY style_key
),
r AS (
  SELECT style_key,
    sum(units_returned) FILTER (WHERE return_date BETWEEN DATE '2024-12-24' AND DATE '2024-12-31') AS returns_recent,
    sum(units_returned) FILTER (WHERE return_date BETWEEN DATE '2024-12-24' AND DATE '2024-12-31' AND is_rto) AS rto_qty,
    sum(units_returned) FILTER (WHERE return_date BETWEEN DATE '2024-12-24' AND DATE '2024-12-31' AND NOT is_rto) AS return_qty
  FROM returns GROUP BY style_key
),
b AS (
  SELECT st.style_id, st.style_key,
    date_diff('day', CAST(f.first_ts AS DATE), DATE '2024-12-31') AS age_days,
    COALESCE(s.recent, 0) AS orders_recent, COALESCE(s.prev, 0) AS orders_prev,
    COALESCE(r.returns_recent, 0.0) AS returns_recent, COALESCE(r.rto_qty, 0.0) AS rto_qty,
    COALESCE(r.return_qty, 0.0) AS return_qty
  FROM styles st
  LEFT JOIN first_order f ON f.style_key = st.style_key
  LEFT JOIN s ON s.style_key = st.style_key
  LEFT JOIN r ON r.style_key = st.style_key
),
m AS (
  SELECT *,
    CASE WHEN orders_recent > 0 THEN returns_recent / orders_recent ELSE 0.0 END AS return_pct,
    CASE WHEN orders_prev <> 0 THEN (orders_recent - orders_prev) / CAST(orders_prev AS DOUBLE)
         WHEN orders_recent > 0 THEN 1.0 ELSE 0.0 END AS momentum
  FROM b
),
t AS (
  SELECT *,
    CASE WHEN age_days IS NOT NULL AND age_days <= 60 THEN 'NEW'
         WHEN orders_recent >= 3 AND orders_prev = 0 THEN 'STARTED'
         WHEN momentum > 0.15 THEN 'RISING' WHEN momentum < -0.15 THEN 'FALLING' ELSE 'FLAT' END AS tag
  FROM m
)
SELECT style_id, style_key, tag, CAST(orders_recent AS BIGINT) AS orders_recent, CAST(orders_prev AS BIGINT) AS orders_prev,
  returns_recent, return_pct, momentum,
  CASE WHEN tag = 'NEW' THEN 'YES' ELSE '' END AS is_new,
  CASE WHEN tag = 'NEW' THEN 'New (≤ 60d)' WHEN tag = 'STARTED' THEN 'Started performing recently'
       WHEN return_pct >= 0.35 THEN 'High returns (' || printf('%.1f', 100.0 * return_pct) || '%)'
       WHEN tag IN ('RISING', 'FALLING') THEN tag ELSE '' END AS note,
  rto_qty, return_qty
FROM t
