WITH recent_dates AS (
    SELECT site_no, othvr_date AS moment FROM ${recent_notices}
    UNION ALL SELECT site_no, date_start FROM ${recent_sites_with_lease}),
dated_sites AS (SELECT *, DATE '9999-12-31' AS as_of FROM sites),
dated_leases AS (SELECT *, DATE '9999-12-31' AS as_of FROM leases)
SELECT site_no, vacancy_status, vacant_since, held_by,
       list_min([held_by::DATE + n::INT FOR n IN range(530, 560)
                 IF held_by::DATE + n::INT - INTERVAL 18 MONTH >= held_by]) AS enters_on
FROM ${dated_outcomes} JOIN (SELECT site_no, max(moment) AS held_by FROM recent_dates GROUP BY site_no) USING (site_no)
WHERE outcome = 'reported'
