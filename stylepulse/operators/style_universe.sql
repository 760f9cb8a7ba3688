-- The distinct catalog spellings with their keys (the catalog is never empty here).
SELECT DISTINCT style_id, style_key FROM catalog
