-- Kaplan-Meier estimate of the share of order lines that come back within 60 days.
WITH lines AS (
  SELECT order_line_id, min(order_date) AS order_date, coalesce(min(nullif(style_key, '')), '') AS style_key
  FROM sales GROUP BY order_line_id HAVING min(order_date) <= DATE '2024-12-31'
),
back AS (
  SELECT order_line_id, min(return_date) AS return_date FROM returns
  WHERE order_line_id IS NOT NULL AND return_date <= DATE '2024-12-31' GROUP BY order_line_id
),
followed AS (
  SELECT style_key, return_date IS NOT NULL AS came_back,
         greatest(datediff('day', order_date, coalesce(return_date, DATE '2024-12-31')), 0) AS days
  FROM lines LEFT JOIN back USING (order_line_id)
),
risks AS (
  SELECT d.style_key, d.days, count(*) FILTER (f.came_back AND f.days = d.days) AS r, count(*) AS n
  FROM (SELECT DISTINCT style_key, days FROM followed WHERE came_back AND days <= 60) d
  JOIN followed f ON f.style_key = d.style_key AND f.days >= d.days
  GROUP BY ALL
),
kept AS (SELECT style_key, product(1 - r / n) AS kept FROM risks GROUP BY style_key)
SELECT f.style_key, count(*) AS lines, count(*) FILTER (came_back AND days <= 60) AS returned,
       count(*) FILTER (came_back AND days <= 60) / count(*) AS returned_share, 1 - coalesce(any_value(kept), 1) AS expected_share
FROM followed f LEFT JOIN kept USING (style_key) GROUP BY f.style_key
