-- Column profiles of the three export tables, written out per column of their fixed schemas.
SELECT 'order_export' AS table_name, 'order_line_id' AS column_name, 1 AS column_no, 'bigint' AS data_type, count(*) AS rows, count(*) - count(order_line_id) AS nulls, false AS is_date_col, true AS is_style_col, false AS is_qty_col FROM order_export
UNION ALL SELECT 'order_export' AS table_name, 'created_on' AS column_name, 2 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(created_on) AS nulls, false AS is_date_col, false AS is_style_col, false AS is_qty_col FROM order_export
UNION ALL SELECT 'order_export' AS table_name, 'style_id' AS column_name, 3 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(style_id) AS nulls, false AS is_date_col, true AS is_style_col, false AS is_qty_col FROM order_export
UNION ALL SELECT 'order_export' AS table_name, 'seller_sku' AS column_name, 4 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(seller_sku) AS nulls, false AS is_date_col, false AS is_style_col, false AS is_qty_col FROM order_export
UNION ALL SELECT 'order_export' AS table_name, 'size' AS column_name, 5 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(size) AS nulls, false AS is_date_col, false AS is_style_col, false AS is_qty_col FROM order_export
UNION ALL SELECT 'order_export' AS table_name, 'brand' AS column_name, 6 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(brand) AS nulls, false AS is_date_col, false AS is_style_col, false AS is_qty_col FROM order_export
UNION ALL SELECT 'order_export' AS table_name, 'final_amount' AS column_name, 7 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(final_amount) AS nulls, false AS is_date_col, false AS is_style_col, false AS is_qty_col FROM order_export
UNION ALL SELECT 'order_export' AS table_name, 'ingested_at' AS column_name, 8 AS column_no, 'timestamp_ntz' AS data_type, count(*) AS rows, count(*) - count(ingested_at) AS nulls, false AS is_date_col, false AS is_style_col, false AS is_qty_col FROM order_export
UNION ALL SELECT 'return_export' AS table_name, 'return_line_id' AS column_name, 1 AS column_no, 'bigint' AS data_type, count(*) AS rows, count(*) - count(return_line_id) AS nulls, false AS is_date_col, true AS is_style_col, false AS is_qty_col FROM return_export
UNION ALL SELECT 'return_export' AS table_name, 'order_line_id' AS column_name, 2 AS column_no, 'bigint' AS data_type, count(*) AS rows, count(*) - count(order_line_id) AS nulls, false AS is_date_col, true AS is_style_col, false AS is_qty_col FROM return_export
UNION ALL SELECT 'return_export' AS table_name, 'return_registered_on' AS column_name, 3 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(return_registered_on) AS nulls, false AS is_date_col, false AS is_style_col, false AS is_qty_col FROM return_export
UNION ALL SELECT 'return_export' AS table_name, 'style_id' AS column_name, 4 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(style_id) AS nulls, false AS is_date_col, true AS is_style_col, false AS is_qty_col FROM return_export
UNION ALL SELECT 'return_export' AS table_name, 'quantity' AS column_name, 5 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(quantity) AS nulls, false AS is_date_col, false AS is_style_col, true AS is_qty_col FROM return_export
UNION ALL SELECT 'return_export' AS table_name, 'return_type' AS column_name, 6 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(return_type) AS nulls, false AS is_date_col, false AS is_style_col, false AS is_qty_col FROM return_export
UNION ALL SELECT 'return_export' AS table_name, 'return_reason' AS column_name, 7 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(return_reason) AS nulls, false AS is_date_col, false AS is_style_col, false AS is_qty_col FROM return_export
UNION ALL SELECT 'return_export' AS table_name, 'brand' AS column_name, 8 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(brand) AS nulls, false AS is_date_col, false AS is_style_col, false AS is_qty_col FROM return_export
UNION ALL SELECT 'return_export' AS table_name, 'ingested_at' AS column_name, 9 AS column_no, 'timestamp_ntz' AS data_type, count(*) AS rows, count(*) - count(ingested_at) AS nulls, false AS is_date_col, false AS is_style_col, false AS is_qty_col FROM return_export
UNION ALL SELECT 'catalog_export' AS table_name, 'style_id' AS column_name, 1 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(style_id) AS nulls, false AS is_date_col, true AS is_style_col, false AS is_qty_col FROM catalog_export
UNION ALL SELECT 'catalog_export' AS table_name, 'brand' AS column_name, 2 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(brand) AS nulls, false AS is_date_col, false AS is_style_col, false AS is_qty_col FROM catalog_export
UNION ALL SELECT 'catalog_export' AS table_name, 'category' AS column_name, 3 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(category) AS nulls, false AS is_date_col, false AS is_style_col, false AS is_qty_col FROM catalog_export
UNION ALL SELECT 'catalog_export' AS table_name, 'product_name' AS column_name, 4 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(product_name) AS nulls, false AS is_date_col, true AS is_style_col, false AS is_qty_col FROM catalog_export
UNION ALL SELECT 'catalog_export' AS table_name, 'first_updated' AS column_name, 5 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(first_updated) AS nulls, true AS is_date_col, false AS is_style_col, false AS is_qty_col FROM catalog_export
UNION ALL SELECT 'catalog_export' AS table_name, 'mrp' AS column_name, 6 AS column_no, 'string' AS data_type, count(*) AS rows, count(*) - count(mrp) AS nulls, false AS is_date_col, false AS is_style_col, false AS is_qty_col FROM catalog_export
