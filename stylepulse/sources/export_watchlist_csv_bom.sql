-- The watchlist as read back from CSV: empty strings come back null (needs watchlist).
SELECT NULLIF(style_id, '') AS style_id, NULLIF(style_key, '') AS style_key, tag, orders_recent, orders_prev,
  returns_recent, return_pct, momentum, NULLIF(is_new, '') AS is_new, NULLIF(note, '') AS note, rto_qty, return_qty
FROM watchlist
