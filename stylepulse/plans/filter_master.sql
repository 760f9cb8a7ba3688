-- Active or New high-return master styles whose id matches ^sty2000, any case (needs master_table).
SELECT * FROM master_table
WHERE status IN ('Active', 'New') AND risk_flag IN ('High Returns') AND regexp_matches(style_id, '(?i)^sty2000')
