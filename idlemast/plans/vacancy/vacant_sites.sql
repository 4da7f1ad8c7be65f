WITH scope AS ${sites_in_scope}
SELECT src_order, site_no, site_name, status_of_progress, date_start, othvr_date, latitude, longitude
FROM scope s
WHERE NOT EXISTS (FROM leases l WHERE l.site_no = s.site_no AND l.is_active = 'Yes')
  AND NOT EXISTS (FROM leases l WHERE l.site_no = s.site_no AND l.is_active = 'No' AND l.termination_date IS NULL
                                  AND l.commencement_date > TIMESTAMP '2023-03-13')
  AND NOT (EXISTS (FROM scope t WHERE t.site_no = s.site_no AND t.date_start > TIMESTAMP '2023-03-13')
           AND EXISTS (FROM leases l WHERE l.site_no = s.site_no))
  AND NOT EXISTS (FROM scope t WHERE t.site_no = s.site_no AND t.display_on_web IS DISTINCT FROM 'Yes')
  AND NOT EXISTS (FROM scope t WHERE t.site_no = s.site_no AND t.othvr_date > TIMESTAMP '2023-03-13')
