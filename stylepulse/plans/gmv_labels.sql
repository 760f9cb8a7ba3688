-- Rupee labels of lifetime GMV per master style (needs master_table).
SELECT style_id, gmv,
  CASE WHEN gmv IS NULL THEN '0'
       WHEN gmv >= 10000000 THEN '₹' || printf('%.2f', gmv / 10000000) || ' Cr'
       WHEN gmv >= 100000 THEN '₹' || printf('%.2f', gmv / 100000) || ' L'
       WHEN gmv >= 1000 THEN '₹' || printf('%.1f', gmv / 1000) || 'K'
       ELSE '₹' || format('{:,.0f}', gmv) END AS gmv_label
FROM master_table
