SELECT as_of, site_no, vacancy_status, termination_date, vacant_since, vacant_days,
       vacant_days // 30 AS vacant_months, vacant_days // 365 AS vacant_years
FROM ${outcome_history}
WHERE outcome = 'reported'
