-- Master table aged from the earliest catalog live date of the key (falling back to the
-- first order), with the zero-sale status; as-of day 2024-12-31, threshold 0.35.
WITH styles AS (SELECT DISTINCT style_id, style_key FROM catalog),
live AS (SELECT style_key, min(live_ts) AS live_ts FROM catalog GROUP BY style_key),
s AS (
  SELECT style_key, count(*) AS orders, sum(net_gmv) AS gmv, min(order_ts) AS first_ts, max(order_ts) AS last_ts
  FROM sales GROUP BY style_key
),
r AS (SELECT style_key, sum(units_returned) AS units FROM returns GROUP BY style_key),
b AS (
  SELECT st.style_id, st.style_key, COALESCE(l.live_ts, s.first_ts) AS first_updated,
    COALESCE(s.orders, 0) AS orders, COALESCE(CAST(s.gmv AS DOUBLE), 0.0) AS gmv,
    s.first_ts AS first_order_date, s.last_ts AS last_order_date, COALESCE(r.units, 0.0) AS units_returned
  FROM styles st LEFT JOIN live l ON l.style_key = st.style_key
  LEFT JOIN s ON s.style_key = st.style_key LEFT JOIN r ON r.style_key = st.style_key
),
a AS (SELECT *, date_diff('day', CAST(first_updated AS DATE), DATE '2024-12-31') AS age_days,
        CASE WHEN orders > 0 THEN units_returned / orders ELSE 0.0 END AS return_pct FROM b)
SELECT style_id, style_key, first_updated, CAST(age_days AS BIGINT) AS age_days,
  CASE WHEN age_days IS NULL THEN 'Unknown' WHEN age_days <= 7 THEN '0-7d' WHEN age_days <= 30 THEN '8-30d'
       WHEN age_days <= 60 THEN '31-60d' WHEN age_days <= 90 THEN '61-90d' ELSE '91d+' END AS newness_bucket,
  CAST(orders AS BIGINT) AS orders, gmv, first_order_date, last_order_date, units_returned, return_pct,
  CASE WHEN first_updated IS NULL AND orders = 0 THEN 'Catalog-Only' WHEN first_updated IS NULL THEN 'Unknown'
       WHEN orders = 0 AND age_days >= 14 THEN 'Zero-Sale' WHEN age_days <= 60 THEN 'New'
       WHEN orders > 0 THEN 'Active' ELSE 'Unknown' END AS status,
  CASE WHEN return_pct >= 0.35 THEN 'High Returns' ELSE '' END AS risk_flag
FROM a
