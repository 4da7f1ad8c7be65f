SELECT src_order, site_no, is_active, commencement_date, termination_date
FROM leases SEMI JOIN ${vacant_sites} USING (site_no)
