SELECT *, vacant_days // 30 AS vacant_months, vacant_days // 365 AS vacant_years
FROM (SELECT d.src_order AS site_order, l.src_order AS lease_order, d.site_no, d.vacancy_status,
             l.termination_date::DATE AS termination_date,
             coalesce(l.termination_date::DATE, d.vacant_since) AS vacant_since,
             DATE '2024-09-13' - coalesce(l.termination_date::DATE, d.vacant_since) AS vacant_days
      FROM ${vacancy_duration} d LEFT JOIN leases l ON l.site_no = d.site_no)
