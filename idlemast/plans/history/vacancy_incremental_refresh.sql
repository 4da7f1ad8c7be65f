WITH dated_sites AS (SELECT *, DATE '2024-12-13' AS as_of FROM sites),
older AS (
    WITH dated_leases AS (SELECT *, DATE '2024-12-13' AS as_of FROM leases)
    FROM ${dated_outcomes} WHERE outcome = 'reported'),
newer AS (
    WITH dated_leases AS (
        SELECT *, DATE '2024-12-13' AS as_of
        FROM (FROM ${lease_upsert} UNION ALL BY NAME FROM leases WHERE lease_id IS NULL))
    FROM ${dated_outcomes} WHERE outcome = 'reported')
SELECT site_no,
       CASE WHEN o.outcome IS NULL THEN 'inserted' WHEN n.outcome IS NULL THEN 'deleted'
            WHEN o.vacancy_status = n.vacancy_status AND o.vacant_since = n.vacant_since THEN 'unchanged'
            ELSE 'updated' END AS action,
       n.vacancy_status, n.vacant_since, n.vacant_days
FROM older o FULL JOIN newer n USING (site_no)
