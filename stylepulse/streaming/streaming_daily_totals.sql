-- Orders and GMV per non-null order day over all conformed sales.
SELECT order_date, count(*) AS orders, sum(net_gmv) AS gmv FROM sales WHERE order_date IS NOT NULL GROUP BY order_date
