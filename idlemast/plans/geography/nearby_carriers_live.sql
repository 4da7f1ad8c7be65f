WITH near AS MATERIALIZED ${stream_nearest_carriers}
SELECT site_no, a.neighbor_name AS att_nearby, a.distance AS att_miles, t.neighbor_name AS tmo_nearby,
       t.distance AS tmo_miles, v.neighbor_name AS vzw_nearby, v.distance AS vzw_miles
FROM ${report_sites}
LEFT JOIN (FROM near WHERE owner = 'ATT') a USING (site_no)
LEFT JOIN (FROM near WHERE owner = 'T-Mobile') t USING (site_no)
LEFT JOIN (FROM near WHERE owner = 'Verizon') v USING (site_no)
