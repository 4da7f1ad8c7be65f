FROM ${recent_sites} SEMI JOIN leases USING (site_no)
