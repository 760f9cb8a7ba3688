-- Master styles per status (needs the master_table expression).
SELECT status, count(*) AS styles FROM master_table GROUP BY status
