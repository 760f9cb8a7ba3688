-- The forecast at 12 weekly as-of days from 2024-10-01 against the orders of the
-- 10 days after each: lookback [d-30, d], momentum from [d-7, d] and [d-14, d-8].
WITH days AS (
  SELECT CAST(d AS DATE) AS as_of FROM range(TIMESTAMP '2024-10-01', TIMESTAMP '2024-12-18', INTERVAL 7 DAY) t(d)
),
styles AS (SELECT DISTINCT style_id, style_key FROM catalog),
daily AS (SELECT style_key, order_date, count(*) AS n FROM sales WHERE order_date IS NOT NULL GROUP BY style_key, order_date),
counts AS (
  SELECT x.style_key, d.as_of,
    COALESCE(sum(x.n) FILTER (WHERE x.order_date BETWEEN d.as_of - 30 AND d.as_of), 0) AS n,
    COALESCE(sum(x.n) FILTER (WHERE x.order_date BETWEEN d.as_of - 7 AND d.as_of), 0) AS recent,
    COALESCE(sum(x.n) FILTER (WHERE x.order_date BETWEEN d.as_of - 14 AND d.as_of - 8), 0) AS prev,
    COALESCE(sum(x.n) FILTER (WHERE x.order_date BETWEEN d.as_of + 1 AND d.as_of + 10), 0) AS actual_orders
  FROM days d JOIN daily x ON x.order_date BETWEEN d.as_of - 30 AND d.as_of + 10
  GROUP BY x.style_key, d.as_of
),
f AS (
  SELECT st.style_id, c.as_of, c.actual_orders, CAST(c.n AS DOUBLE) / 30.0 AS avg,
    CASE WHEN prev <> 0 THEN (recent - prev) / CAST(prev AS DOUBLE) WHEN recent > 0 THEN 1.0 ELSE 0.0 END AS m
  FROM styles st JOIN counts c ON c.style_key = st.style_key WHERE c.n > 0
),
g AS (SELECT *, avg * CAST(10 AS DOUBLE) * 3.0e0 * (1.0e0 + least(greatest(m, -3e-1), 5e-1)) AS gross FROM f),
h AS (SELECT *, gross * 7.5e-1 AS net, 1.28e0 * sqrt(gross) AS safety FROM g)
SELECT as_of, style_id, round_even(net, 0) AS net_forecast, CAST(ceil(net + safety) AS BIGINT) AS total_required,
  CAST(actual_orders AS BIGINT) AS actual_orders, abs(CAST(actual_orders AS DOUBLE) - round_even(net, 0)) AS abs_error
FROM h
