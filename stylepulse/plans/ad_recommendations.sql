-- Advertising action per style from the live-date master (needs master_table_live_date).
SELECT style_id, style_key, orders, return_pct, age_days,
  CASE WHEN orders >= 2 AND return_pct < 0.35 THEN 'SCALE'
       WHEN orders >= 2 AND return_pct >= 0.35 THEN 'STOP (High Returns)'
       WHEN age_days <= 60 AND orders < 2 THEN 'PUSH (New Discovery)'
       WHEN age_days > 60 AND orders = 0 THEN 'PUSH (Zero-Sale)'
       ELSE 'WATCH' END AS recommendation
FROM master_table_live_date
