SELECT *, EXISTS (FROM leases l WHERE l.site_no = h.site_no) AS ever_leased
FROM ${cluster_heads} h SEMI JOIN ${vacant_sites} USING (src_order)
