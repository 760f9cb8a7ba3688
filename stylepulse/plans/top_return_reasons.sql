-- The ten reasons with most return rows, ties by reason (code point order).
SELECT CAST(row_number() OVER (ORDER BY returns DESC, reason) AS BIGINT) AS rank, reason, returns
FROM (SELECT reason, count(*) AS returns FROM returns WHERE reason IS NOT NULL GROUP BY reason)
ORDER BY rank LIMIT 10
