SELECT src_order, site_no,
       if(last_end IS NULL, 'Always Naked', 'Naked') AS vacancy_status,
       last_end::DATE AS termination_date,
       coalesce(last_end, date_start, othvr_date, TIMESTAMP '2014-01-01')::DATE AS vacant_since,
       DATE '2024-09-13' - vacant_since AS vacant_days,
       vacant_days // 30 AS vacant_months,
       vacant_days // 365 AS vacant_years
FROM (SELECT *, (SELECT max(termination_date) FROM leases l WHERE l.site_no = s.site_no) AS last_end
      FROM ${vacant_sites} s
      WHERE NOT EXISTS (FROM leases l WHERE l.site_no = s.site_no AND l.termination_date IS NULL))
