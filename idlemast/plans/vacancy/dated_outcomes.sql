-- The rules for every as_of and site_no of the tables dated_sites and dated_leases, which the caller defines.
WITH scope AS (
    SELECT * FROM dated_sites
    WHERE (status_of_progress IS NULL OR status_of_progress = 'Built') AND site_cluster_name = site_no),
chosen AS (
    SELECT as_of, site_no, date_start FROM scope
    QUALIFY row_number() OVER (PARTITION BY as_of, site_no ORDER BY status_of_progress NULLS FIRST, src_order) = 1),
keys AS (SELECT DISTINCT as_of, site_no, as_of - INTERVAL 18 MONTH AS cutoff FROM dated_sites
    WHERE site_no IS NOT NULL),
tests AS (
    SELECT k.as_of, k.site_no, c.site_no IS NOT NULL AS in_scope, c.date_start,
        EXISTS (FROM dated_sites s WHERE s.as_of = k.as_of AND s.site_no = k.site_no
                AND coalesce(s.status_of_progress, 'Built') = 'Built') AS built,
        EXISTS (FROM dated_leases l WHERE l.as_of = k.as_of AND l.site_no = k.site_no
            AND l.is_active = 'Yes') AS active,
        EXISTS (FROM dated_leases l WHERE l.as_of = k.as_of AND l.site_no = k.site_no AND l.is_active = 'No'
                AND l.termination_date IS NULL AND l.commencement_date > k.cutoff) AS pending,
        EXISTS (FROM scope s WHERE s.as_of = k.as_of AND s.site_no = k.site_no AND s.date_start > k.cutoff)
            AND EXISTS (FROM dated_leases l WHERE l.as_of = k.as_of AND l.site_no = k.site_no) AS recent,
        EXISTS (FROM scope s WHERE s.as_of = k.as_of AND s.site_no = k.site_no
                AND s.display_on_web IS DISTINCT FROM 'Yes') AS hidden,
        EXISTS (FROM scope s WHERE s.as_of = k.as_of AND s.site_no = k.site_no AND s.othvr_date > k.cutoff) AS noticed,
        EXISTS (FROM dated_leases l WHERE l.as_of = k.as_of AND l.site_no = k.site_no
                AND l.termination_date IS NULL) AS open_ended,
        (SELECT max(termination_date) FROM dated_leases l WHERE l.as_of = k.as_of AND l.site_no = k.site_no) AS last_end
    FROM keys k LEFT JOIN chosen c ON c.as_of = k.as_of AND c.site_no = k.site_no)
SELECT as_of, site_no,
       CASE WHEN NOT built THEN 'not_built' WHEN NOT in_scope THEN 'not_cluster_head' WHEN active THEN 'active_lease'
            WHEN pending THEN 'pending_lease' WHEN recent THEN 'recent_with_lease' WHEN hidden THEN 'unmarketable'
            WHEN noticed THEN 'recent_notice' WHEN open_ended THEN 'open_ended_lease'
            WHEN date_start IS NULL THEN 'no_start_date' ELSE 'reported' END AS outcome,
       if(in_scope, list_sum([active, pending, recent, hidden, noticed, open_ended]::INT[]), NULL)::BIGINT AS rules_hit,
       if(last_end IS NULL, 'Always Naked', 'Naked') AS vacancy_status,
       last_end::DATE AS termination_date,
       coalesce(last_end, date_start)::DATE AS vacant_since,
       as_of - vacant_since AS vacant_days
FROM tests
