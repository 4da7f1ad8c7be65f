WITH older AS (
    FROM ${lease_sightings}
    WHERE as_of = (SELECT max(export_date) FROM past_leases WHERE export_date < DATE '2024-09-13'))
SELECT * FROM (
    SELECT lease_id,
           CASE WHEN o.src_order IS NULL THEN 'added' WHEN n.src_order IS NULL THEN 'removed'
               ELSE 'changed' END AS change,
           if(change = 'changed', concat_ws(',',
               if(o.site_no IS DISTINCT FROM n.site_no, 'site_no', NULL),
               if(o.is_active IS DISTINCT FROM n.is_active, 'is_active', NULL),
               if(o.commencement_date IS DISTINCT FROM n.commencement_date, 'commencement_date', NULL),
               if(o.termination_date IS DISTINCT FROM n.termination_date, 'termination_date', NULL)), NULL)
               AS changed_columns,
           if(change = 'removed', o.site_no, n.site_no) AS site_no,
           o.termination_date AS old_termination, n.termination_date AS new_termination
    FROM older o FULL JOIN ${first_lease_rows} n USING (lease_id))
WHERE changed_columns IS DISTINCT FROM ''
