SELECT site_no, src_order, lease_id, tenant, is_active, commencement_date, termination_date, monthly_rent
FROM leases
WHERE site_no IS NOT NULL AND termination_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_no ORDER BY termination_date DESC, src_order) = 1
