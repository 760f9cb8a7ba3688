-- Conformed sales, returns and catalog over the raw export tables
-- (order_export, return_export, catalog_export), as common table expressions.
-- Date texts and style ids are parsed once per distinct value (date_vocab,
-- key_vocab) and joined back. Written for DuckDB as an independent statement
-- of the conforming rules.
date_vocab AS (
  SELECT raw_text,
    CASE
      WHEN t = '' THEN NULL
      WHEN regexp_full_match(t, '[0-9]+\.?[0-9]*|\.[0-9]+') THEN
        CASE WHEN TRY_CAST(t AS DECIMAL(38,18)) BETWEEN 1 AND 2958465
          THEN TIMESTAMP '1899-12-30 00:00:00'
               + to_microseconds(CAST(round_even(TRY_CAST(t AS DECIMAL(38,18)) * 86400000000, 0) AS BIGINT))
        END
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
        THEN try_strptime(t, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
      WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
        THEN try_strptime(t, ['%Y/%m/%d %H:%M:%S', '%Y/%m/%d %H:%M', '%Y/%m/%d'])
      WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
        THEN try_strptime(t, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y'])
      WHEN regexp_full_match(t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
        THEN try_strptime(t, ['%m-%d-%Y %H:%M:%S', '%m-%d-%Y %H:%M', '%m-%d-%Y'])
      WHEN regexp_full_match(t, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
        THEN try_strptime(t, ['%d-%b-%Y %H:%M:%S', '%d-%b-%Y %H:%M', '%d-%b-%Y'])
      WHEN regexp_full_match(t, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
        THEN try_strptime(t, ['%d %b %Y %H:%M:%S', '%d %b %Y %H:%M', '%d %b %Y'])
      WHEN regexp_full_match(t, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
        THEN try_strptime(t, ['%b %d, %Y %H:%M:%S', '%b %d, %Y %H:%M', '%b %d, %Y'])
    END AS parsed_ts
  FROM (
    SELECT raw_text, regexp_replace(raw_text, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS t
    FROM (
      SELECT created_on AS raw_text FROM order_export
      UNION SELECT return_registered_on FROM return_export
      UNION SELECT first_updated FROM catalog_export
    ) WHERE raw_text IS NOT NULL
  )
),
key_vocab AS (
  SELECT raw_style_id,
    CASE
      WHEN raw_style_id IS NULL THEN ''
      WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND TRY_CAST(t AS DECIMAL(38,10)) = round(TRY_CAST(t AS DECIMAL(38,10)), 0)
        THEN CAST(CAST(TRY_CAST(t AS DECIMAL(38,10)) AS DECIMAL(38,0)) AS VARCHAR)
      ELSE lower(t)
    END AS style_key
  FROM (
    SELECT raw_style_id, regexp_replace(raw_style_id, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS t
    FROM (
      SELECT style_id AS raw_style_id FROM order_export
      UNION SELECT style_id FROM return_export
      UNION SELECT style_id FROM catalog_export
    )
  )
),
sales AS (
  SELECT o.order_line_id, d.parsed_ts AS order_ts, CAST(d.parsed_ts AS DATE) AS order_date,
    COALESCE(CAST(CAST(d.parsed_ts AS DATE) - DATE '0001-01-01' AS BIGINT) + 1 + 693594, 0) AS order_date_num,
    o.style_id, k.style_key,
    upper(regexp_replace(o.size, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS sku,
    o.brand, CAST(1 AS BIGINT) AS net_units,
    COALESCE(
      CASE WHEN regexp_full_match(trim(o.final_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(trim(o.final_amount) AS DECIMAL(18,4)) END,
      CAST(0 AS DECIMAL(18,4))) AS net_gmv,
    o.ingested_at
  FROM order_export o
  LEFT JOIN date_vocab d ON d.raw_text = o.created_on
  LEFT JOIN key_vocab k ON k.raw_style_id IS NOT DISTINCT FROM o.style_id
),
returns AS (
  SELECT r.return_line_id, r.order_line_id, d.parsed_ts AS return_ts, CAST(d.parsed_ts AS DATE) AS return_date,
    COALESCE(CAST(CAST(d.parsed_ts AS DATE) - DATE '0001-01-01' AS BIGINT) + 1 + 693594, 0) AS return_date_num,
    r.style_id, k.style_key,
    COALESCE(
      CASE WHEN regexp_full_match(trim(r.quantity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(trim(r.quantity) AS DOUBLE) END, 1.0) AS units_returned,
    CASE WHEN COALESCE(trim(r.return_type), '') = '' THEN '(Unknown)' ELSE r.return_type END AS return_type,
    COALESCE(contains(lower(r.return_type), 'rto'), false) AS is_rto,
    r.return_reason AS reason, r.brand, r.ingested_at
  FROM return_export r
  LEFT JOIN date_vocab d ON d.raw_text = r.return_registered_on
  LEFT JOIN key_vocab k ON k.raw_style_id IS NOT DISTINCT FROM r.style_id
),
catalog AS (
  SELECT c.style_id, k.style_key, c.brand, c.category, c.product_name,
    d.parsed_ts AS live_ts, CAST(d.parsed_ts AS DATE) AS live_date,
    CASE WHEN regexp_full_match(trim(c.mrp), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trim(c.mrp) AS DECIMAL(18,4)) END AS mrp
  FROM catalog_export c
  LEFT JOIN date_vocab d ON d.raw_text = c.first_updated
  LEFT JOIN key_vocab k ON k.raw_style_id = c.style_id
  WHERE c.style_id IS NOT NULL
)
