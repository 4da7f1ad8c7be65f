FROM ${cluster_heads} ANTI JOIN ${recent_sites_with_lease} USING (site_no)
