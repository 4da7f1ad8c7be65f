SELECT changed_at::DATE AS change_day, coalesce(tenant, '(none)') AS tenant, count(*) FILTER (NOT late) AS updates,
       count(*) FILTER (NOT late AND op = 'delete') AS deletes,
       count(*) FILTER (NOT late AND op <> 'delete' AND is_active = 'No' AND termination_date IS NOT NULL) AS endings,
       count(DISTINCT lease_id) FILTER (NOT late) AS leases_touched, count(*) FILTER (late) AS late_updates
FROM (SELECT DISTINCT *, received_at > changed_at + INTERVAL 24 HOUR AS late FROM lease_updates)
GROUP BY 1, 2
