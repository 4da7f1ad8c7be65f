SELECT lease_id, site_no, tenant, is_active, commencement_date, termination_date, monthly_rent,
       NULL::BIGINT AS last_update_id
FROM ${first_lease_rows} ANTI JOIN lease_updates USING (lease_id)
UNION ALL
SELECT lease_id, site_no, tenant, is_active, commencement_date, termination_date, monthly_rent, update_id
FROM (FROM lease_updates QUALIFY row_number() OVER (PARTITION BY lease_id ORDER BY changed_at DESC, update_id DESC) = 1)
WHERE op <> 'delete'
