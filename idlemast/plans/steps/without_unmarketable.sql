FROM ${cluster_heads} ANTI JOIN ${unmarketable_sites} USING (site_no)
