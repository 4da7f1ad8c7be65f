WITH corrected_sites AS (
    SELECT * REPLACE (
        upper(trim(site_no, ' ')) AS site_no, upper(trim(site_cluster_name, ' ')) AS site_cluster_name,
        regexp_replace(status_of_progress, '^ *built *$', 'Built', 'i') AS status_of_progress,
        regexp_replace(display_on_web, '^ *yes *$', 'Yes', 'i') AS display_on_web)
    FROM sites),
corrected_leases AS (
    SELECT * REPLACE (
        upper(trim(site_no, ' ')) AS site_no,
        CASE lower(trim(is_active, ' ')) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS is_active)
    FROM leases),
corrected AS (WITH sites AS (FROM corrected_sites), leases AS (FROM corrected_leases) FROM ${exclusion_reasons}),
written AS (
    SELECT upper(trim(r.site_no, ' ')) AS site_no, arg_max(outcome, coalesce(step, 10)) AS outcome
    FROM ${exclusion_reasons} r LEFT JOIN ${exclusion_funnel} ON rule = outcome
    GROUP BY 1)
SELECT site_no, if(c.outcome = 'reported', 'New naked site', 'No longer naked') AS change,
       coalesce(nullif(c.outcome, 'reported'), nullif(w.outcome, 'reported'), 'not_listed') AS reason
FROM written w FULL JOIN corrected c USING (site_no)
WHERE 'reported' IN (w.outcome, c.outcome) AND w.outcome IS DISTINCT FROM c.outcome
