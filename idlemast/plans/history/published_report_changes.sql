WITH history AS ${report_backfill},
dates AS (SELECT as_of, previous_as_of FROM ${report_dates} WHERE previous_as_of IS NOT NULL)
SELECT d.as_of, d.previous_as_of, h.site_no, if(h.as_of = d.as_of, 'New naked site', 'No longer naked') AS change,
       h.vacancy_status, h.vacant_since, h.vacant_months
FROM dates d JOIN history h ON h.as_of IN (d.as_of, d.previous_as_of)
QUALIFY count(*) OVER (PARTITION BY d.as_of, h.site_no) = 1
