SELECT src_order, site_no, is_active, commencement_date, termination_date FROM leases WHERE is_active = 'Yes'
