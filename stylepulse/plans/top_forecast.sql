-- The ten forecast styles needing the most units, ties by style id (needs inventory_forecast).
SELECT CAST(row_number() OVER (ORDER BY total_required DESC, style_id) AS BIGINT) AS rank,
  style_id, avg_daily_sales, total_required
FROM inventory_forecast ORDER BY rank LIMIT 10
