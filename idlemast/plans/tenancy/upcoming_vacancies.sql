SELECT site_no, termination_date::DATE AS vacant_on, vacant_on - DATE '2024-09-13' AS days_left, tenant AS last_tenant,
       (SELECT count(*) FROM ${deals_in_progress} d WHERE d.site_no = t.site_no) AS open_deals
FROM ${latest_termination} t
WHERE site_no IN (SELECT site_no FROM ${sites_in_scope})
  AND EXISTS (FROM leases l WHERE l.site_no = t.site_no AND l.is_active = 'Yes')
  AND NOT EXISTS (FROM leases l WHERE l.site_no = t.site_no AND l.termination_date IS NULL)
  AND vacant_on BETWEEN DATE '2024-09-14' AND DATE '2026-03-13'
