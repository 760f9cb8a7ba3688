-- The watchlist for every as-of day of December 2024: recent [d-7, d], previous
-- [d-14, d-8], age from the lifetime first order.
WITH days AS (
  SELECT CAST(d AS DATE) AS as_of FROM range(TIMESTAMP '2024-12-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(d)
),
styles AS (SELECT DISTINCT style_id, style_key FROM catalog),
first_order AS (SELECT style_key, min(order_ts) AS first_ts FROM sales GROUP BY style_key),
daily AS (
  SELECT style_key, order_date, count(*) AS n FROM sales
  WHERE order_date BETWEEN DATE '2024-11-17' AND DATE '2024-12-31' GROUP BY style_key, order_date
),
counts AS (
  SELECT st.style_id, st.style_key, d.as_of,
    COALESCE(sum(x.n) FILTER (WHERE x.order_date BETWEEN d.as_of - 7 AND d.as_of), 0) AS orders_recent,
    COALESCE(sum(x.n) FILTER (WHERE x.order_date BETWEEN d.as_of - 14 AND d.as_of - 8), 0) AS orders_prev
  FROM styles st CROSS JOIN days d
  LEFT JOIN daily x ON x.style_key = st.style_key AND x.order_date BETWEEN d.as_of - 14 AND d.as_of
  GROUP BY st.style_id, st.style_key, d.as_of
),
m AS (
  SELECT c.*, date_diff('day', CAST(f.first_ts AS DATE), c.as_of) AS age_days,
    CASE WHEN orders_prev <> 0 THEN (orders_recent - orders_prev) / CAST(orders_prev AS DOUBLE)
         WHEN orders_recent > 0 THEN 1.0 ELSE 0.0 END AS momentum
  FROM counts c LEFT JOIN first_order f ON f.style_key = c.style_key
)
SELECT as_of, style_id,
  CASE WHEN age_days IS NOT NULL AND age_days <= 60 THEN 'NEW'
       WHEN orders_recent >= 3 AND orders_prev = 0 THEN 'STARTED'
       WHEN momentum > 0.15 THEN 'RISING' WHEN momentum < -0.15 THEN 'FALLING' ELSE 'FLAT' END AS tag,
  CAST(orders_recent AS BIGINT) AS orders_recent, CAST(orders_prev AS BIGINT) AS orders_prev, momentum
FROM m
