WITH older AS (SELECT site_no FROM ${report_backfill} WHERE as_of = ${previous_report_date}),
newer AS (SELECT site_no FROM ${report_sites})
SELECT site_no, 'New naked site' AS change FROM (FROM newer EXCEPT FROM older)
UNION ALL
SELECT site_no, 'No longer naked' FROM (FROM older EXCEPT FROM newer)
