SELECT DISTINCT update_id, site_no, lease_id, tenant, changed_at,
       if(is_active = 'Yes', 'active', 'open_ended') AS signal,
       vacant_days, coalesce(decom_project_status IN ('Active', 'Complete'), false) AS being_removed
FROM lease_updates u JOIN ${report_sites} USING (site_no) JOIN ${with_decommissioning} USING (site_no)
WHERE op <> 'delete' AND (is_active = 'Yes' OR u.termination_date IS NULL)
