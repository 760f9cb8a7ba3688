-- All-time returned units: total, RTO and other.
SELECT COALESCE(sum(units_returned), 0.0) AS total_units,
  COALESCE(sum(units_returned) FILTER (WHERE is_rto), 0.0) AS rto_units,
  COALESCE(sum(units_returned) FILTER (WHERE NOT is_rto), 0.0) AS other_units
FROM returns
