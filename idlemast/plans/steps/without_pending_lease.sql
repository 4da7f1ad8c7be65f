FROM ${cluster_heads} ANTI JOIN ${pending_leases} USING (site_no)
