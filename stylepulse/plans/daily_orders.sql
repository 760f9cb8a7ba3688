-- Orders per order day on or after 2024-12-01 (30 days before the as-of day), no upper bound.
SELECT order_date, count(*) AS orders FROM sales WHERE order_date >= DATE '2024-12-01' GROUP BY order_date
