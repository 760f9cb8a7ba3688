-- Unsold styles live for at least 14 days (needs master_table_live_date).
SELECT style_id, style_key, first_updated, age_days, newness_bucket, status
FROM master_table_live_date WHERE orders = 0 AND age_days >= 14
