-- The ten split styles with the highest customer-return share, ties by style id (needs returns_type_split).
SELECT CAST(row_number() OVER (ORDER BY return_share DESC, style_id) AS BIGINT) AS rank,
  style_id, return_qty, total_returns, return_share
FROM returns_type_split ORDER BY rank LIMIT 10
