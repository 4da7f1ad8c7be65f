WITH near AS ${nearest_per_owner}
SELECT site_no,
       (SELECT neighbor_name FROM near n WHERE n.site_no = r.site_no AND owner = 'ATT') AS att_nearby,
       (SELECT neighbor_name FROM near n WHERE n.site_no = r.site_no AND owner = 'T-Mobile') AS tmo_nearby,
       (SELECT neighbor_name FROM near n WHERE n.site_no = r.site_no AND owner = 'Verizon') AS vzw_nearby
FROM ${report_sites} r
