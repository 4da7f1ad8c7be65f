SELECT * FROM (
    SELECT * FROM sites JOIN ${vacancy_duration} USING (src_order, site_no)
    QUALIFY row_number() OVER (PARTITION BY site_no ORDER BY status_of_progress NULLS FIRST, src_order) = 1)
WHERE date_start IS NOT NULL
