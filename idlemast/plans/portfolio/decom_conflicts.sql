SELECT * FROM (
    SELECT site_no, decom_project_status, created_at,
           (SELECT count(*) FROM leases l WHERE l.site_no = p.site_no AND is_active = 'Yes') AS active_leases,
           (SELECT count(*) FROM ${deals_in_progress} d WHERE d.site_no = p.site_no) AS open_deals
    FROM ${latest_decom_project} p
    WHERE decom_project_status IN ('Active', 'Complete'))
WHERE active_leases + open_deals > 0
