WITH first_leases AS (
    SELECT site_no, termination_date::DATE AS ended FROM leases
    QUALIFY row_number() OVER (PARTITION BY site_no ORDER BY src_order) = 1),
timed AS (
    SELECT *, coalesce(ended, vacant_since) AS since, DATE '2024-09-13' - since AS days, days - vacant_days AS excess
    FROM ${report_sites} LEFT JOIN first_leases USING (site_no))
SELECT site_no, vacancy_status, ended AS termination_date, since AS vacant_since, days AS vacant_days,
       days // 30 AS vacant_months, days // 365 AS vacant_years, excess AS overstated_days
FROM timed
