-- Distinct statuses and buckets of the master and tags of the watchlist (needs master_table, watchlist).
SELECT DISTINCT 'status' AS facet, status AS value FROM master_table
UNION SELECT DISTINCT 'newness_bucket', newness_bucket FROM master_table
UNION SELECT DISTINCT 'tag', tag FROM watchlist
