-- Orders and GMV for the rolling week, the last calendar month and October 2024.
SELECT mode, start_date, end_date,
  (SELECT count(*) FROM sales WHERE order_date BETWEEN start_date AND end_date) AS orders,
  COALESCE((SELECT CAST(sum(net_gmv) AS DOUBLE) FROM sales WHERE order_date BETWEEN start_date AND end_date), 0.0) AS gmv
FROM (VALUES ('rolling_days', DATE '2024-12-25', DATE '2024-12-31'),
             ('calendar_months', DATE '2024-10-01', DATE '2024-11-30'),
             ('between_dates', DATE '2024-10-01', DATE '2024-10-31')) AS w(mode, start_date, end_date)
