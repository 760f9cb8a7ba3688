-- Row counts of the four reports written for 2024-12-31 (needs master_table, watchlist,
-- returns_type_split, inventory_forecast).
SELECT 'master' AS report, DATE '2024-12-31' AS as_of, count(*) AS rows FROM master_table
UNION ALL SELECT 'watchlist', DATE '2024-12-31', count(*) FROM watchlist
UNION ALL SELECT 'returns_split', DATE '2024-12-31', count(*) FROM returns_type_split
UNION ALL SELECT 'forecast', DATE '2024-12-31', count(*) FROM inventory_forecast
