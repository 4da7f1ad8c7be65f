SELECT site_no, count(*) AS live_leases, count(*) FILTER (is_active = 'Yes') AS active_leases,
       count(*) - count(termination_date) AS open_ended_leases, max(termination_date) AS latest_termination,
       active_leases + open_ended_leases = 0 AS all_ended
FROM ${lease_upsert}
WHERE site_no IS NOT NULL
GROUP BY site_no
