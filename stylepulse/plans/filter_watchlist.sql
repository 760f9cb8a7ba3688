-- Rising or started watchlist styles whose id matches 0$ (needs watchlist).
SELECT * FROM watchlist WHERE tag IN ('RISING', 'STARTED') AND regexp_matches(style_id, '(?i)0$')
