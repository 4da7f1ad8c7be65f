WITH dated_sites AS (SELECT *, DATE '2024-09-13' AS as_of FROM sites),
dated_leases AS (SELECT *, DATE '2024-09-13' AS as_of FROM leases)
SELECT site_no, outcome, rules_hit FROM ${dated_outcomes}
