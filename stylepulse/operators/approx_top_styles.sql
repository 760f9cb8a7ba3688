-- Style keys holding at least 1% of all conformed sales rows, with their row counts.
SELECT style_key, CAST(count(*) AS DOUBLE) AS approx_orders
FROM sales GROUP BY style_key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM sales)
