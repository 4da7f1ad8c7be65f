SELECT root_site_no AS site_no, count(*) AS members, count(*) FILTER (leased) AS leased_members,
       first(m.site_no ORDER BY depth, m.site_no) FILTER (leased) AS closest_leased
FROM (SELECT *, EXISTS (FROM leases l WHERE l.site_no = c.site_no AND is_active = 'Yes') AS leased
      FROM ${cluster_roots} c
      WHERE site_no <> root_site_no AND root_site_no IN (SELECT site_no FROM ${report_sites})) m
GROUP BY root_site_no
HAVING leased_members > 0
