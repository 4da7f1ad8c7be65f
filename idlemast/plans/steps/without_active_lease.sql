FROM ${cluster_heads} ANTI JOIN ${leases_by_activity} USING (site_no)
