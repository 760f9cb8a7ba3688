-- Returned units per style key over [2024-11-01, 2024-12-31]: total, RTO, other.
SELECT style_key, sum(units_returned) AS units_returned,
  COALESCE(sum(units_returned) FILTER (WHERE is_rto), 0.0) AS rto_units,
  COALESCE(sum(units_returned) FILTER (WHERE NOT is_rto), 0.0) AS other_units
FROM returns WHERE return_date BETWEEN DATE '2024-11-01' AND DATE '2024-12-31' GROUP BY style_key
