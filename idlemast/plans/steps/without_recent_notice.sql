FROM ${cluster_heads} ANTI JOIN ${recent_notices} USING (site_no)
