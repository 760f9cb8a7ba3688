-- Rows of the conformed sales and returns and of the master table (needs master_table).
SELECT 'sales' AS table_name, count(*) AS rows FROM sales
UNION ALL SELECT 'returns', count(*) FROM returns
UNION ALL SELECT 'master', count(*) FROM master_table
