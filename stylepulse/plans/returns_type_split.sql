-- Returns split per catalog style over [2024-11-01, 2024-12-31] (60 days before the
-- as-of day), over the conformed CTEs returns and catalog.
WITH styles AS (SELECT DISTINCT style_id, style_key FROM catalog),
w AS (
  SELECT style_key,
    COALESCE(sum(units_returned) FILTER (WHERE is_rto), 0.0) AS rto_sum,
    COALESCE(sum(units_returned) FILTER (WHERE NOT is_rto), 0.0) AS other_sum
  FROM returns WHERE return_date BETWEEN DATE '2024-11-01' AND DATE '2024-12-31' GROUP BY style_key
)
SELECT st.style_id, st.style_key,
  CAST(trunc(rto_sum) AS BIGINT) AS rto_qty, CAST(trunc(other_sum) AS BIGINT) AS return_qty,
  CAST(trunc(rto_sum + other_sum) AS BIGINT) AS total_returns,
  rto_sum / (rto_sum + other_sum) AS rto_share, other_sum / (rto_sum + other_sum) AS return_share
FROM styles st JOIN w ON w.style_key = st.style_key
WHERE rto_sum + other_sum <> 0
