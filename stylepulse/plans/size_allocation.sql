-- Units per (style_id, sku) for forecast styles (needs inventory_forecast and size_shares);
-- min share 0.05, min units 1.
WITH p AS (
  SELECT f.style_id, f.style_key, s.sku, s.share, f.total_required,
    CAST(floor(greatest(f.total_required * s.share, f.total_required * 0.05, 1.0)) AS BIGINT) AS base
  FROM inventory_forecast f JOIN size_shares s ON s.style_key = f.style_key
),
q AS (
  SELECT *, total_required - sum(base) OVER (PARTITION BY style_id) AS remaining,
    row_number() OVER (PARTITION BY style_id ORDER BY CASE WHEN share > 0 THEN 0 ELSE 1 END,
                       total_required * share / (base + 1) DESC, sku DESC) AS rnk
  FROM p
)
SELECT style_id, style_key, sku, share, total_required,
  CAST(base + CASE WHEN share > 0 AND rnk <= remaining THEN 1 ELSE 0 END AS BIGINT) AS allocated_units
FROM q
