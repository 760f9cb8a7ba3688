-- The ten split styles with the highest RTO share, ties by style id (needs returns_type_split).
SELECT CAST(row_number() OVER (ORDER BY rto_share DESC, style_id) AS BIGINT) AS rank,
  style_id, rto_qty, total_returns, rto_share
FROM returns_type_split ORDER BY rank LIMIT 10
