SELECT lease_id, n.site_no, n.termination_date::DATE AS termination_day, count(*) AS missed_exports,
       max(o.as_of) AS last_missed, max(o.as_of) - termination_day AS days_late
FROM ${first_lease_rows} n JOIN ${lease_sightings} o USING (lease_id)
WHERE o.as_of < DATE '2024-09-13' AND o.termination_date IS NULL AND o.as_of >= n.termination_date::DATE
GROUP BY 1, 2, 3
