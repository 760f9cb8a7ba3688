-- Catalog keys within one typing error of each uncatalogued key, by comparing all pairs.
WITH missing AS (
  SELECT style_key, count(*) AS orders FROM sales
  WHERE style_key <> '' AND style_key NOT IN (SELECT style_key FROM catalog) GROUP BY style_key
),
listed AS (SELECT DISTINCT style_key AS suggested_key FROM catalog WHERE style_key <> ''),
pairs AS (
  SELECT * FROM missing, listed
  WHERE abs(length(style_key) - length(suggested_key)) <= 1 AND damerau_levenshtein(style_key, suggested_key) = 1
),
sold AS (SELECT DISTINCT style_key, lower(trim(brand)) AS brand FROM sales WHERE trim(brand) <> ''),
offered AS (SELECT DISTINCT style_key, lower(trim(brand)) AS brand FROM catalog WHERE trim(brand) <> '')
SELECT style_key, suggested_key, orders, EXISTS (
  SELECT 1 FROM sold JOIN offered USING (brand) WHERE sold.style_key = pairs.style_key AND offered.style_key = pairs.suggested_key
) AS same_brand
FROM pairs
