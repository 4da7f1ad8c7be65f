SELECT src_order, site_no, commencement_date::DATE AS first_day,
       coalesce(termination_date::DATE, DATE 'infinity') AS end_day
FROM leases
WHERE site_no IS NOT NULL AND (termination_date IS NOT NULL OR is_active = 'Yes') AND first_day < end_day
