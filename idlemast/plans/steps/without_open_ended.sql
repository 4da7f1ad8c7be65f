FROM ${cluster_heads} ANTI JOIN ${open_ended_leases} USING (site_no)
