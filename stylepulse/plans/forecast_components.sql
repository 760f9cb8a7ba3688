-- Unrounded forecast parts per selling catalog style for 2024-12-31.
WITH styles AS (SELECT DISTINCT style_id, style_key FROM catalog),
s AS (
  SELECT style_key,
    count(*) FILTER (WHERE order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31') AS n,
    count(*) FILTER (WHERE order_date BETWEEN DATE '2024-12-24' AND DATE '2024-12-31') AS recent,
    count(*) FILTER (WHERE order_date BETWEEN DATE '2024-12-17' AND DATE '2024-12-23') AS prev
  FROM sales GROUP BY style_key
),
f AS (
  SELECT st.style_id, st.style_key, CAST(n AS DOUBLE) / 30.0 AS avg,
    CASE WHEN prev <> 0 THEN (recent - prev) / CAST(prev AS DOUBLE) WHEN recent > 0 THEN 1.0 ELSE 0.0 END AS m
  FROM styles st JOIN s ON s.style_key = st.style_key WHERE n > 0
),
g AS (SELECT *, avg * CAST(10 AS DOUBLE) * 3.0e0 * (1.0e0 + least(greatest(m, -3e-1), 5e-1)) AS gross FROM f)
SELECT style_id, style_key, avg AS avg_daily_sales, m AS momentum, gross, gross * 7.5e-1 AS net,
  1.28e0 * sqrt(gross) AS safety_stock, CAST(ceil(gross * 7.5e-1 + 1.28e0 * sqrt(gross)) AS BIGINT) AS total_required,
  1.28e0 AS z
FROM g
