SELECT site_no, src_order, site_name, state, date_start,
       vacancy_status, termination_date, vacant_since, vacant_days, vacant_months, vacant_years
FROM ${report_towers}
