-- Returned units per (style_key, reason) for return dates on or after 2024-11-01, reasons as written.
SELECT style_key, reason, sum(units_returned) AS units
FROM returns WHERE return_date >= DATE '2024-11-01' AND reason IS NOT NULL
GROUP BY style_key, reason
