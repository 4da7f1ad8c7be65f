SELECT export_date AS as_of, * FROM past_leases WHERE export_date < DATE '2024-09-13'
UNION ALL BY NAME
SELECT DATE '2024-09-13' AS as_of, * FROM leases
