SELECT site_no,
       max(neighbor_name) FILTER (owner = 'ATT') AS att_nearby,
       max(neighbor_name) FILTER (owner = 'T-Mobile') AS tmo_nearby,
       max(neighbor_name) FILTER (owner = 'Verizon') AS vzw_nearby
FROM ${nearest_per_owner}
WHERE owner IN ('ATT', 'T-Mobile', 'Verizon')
GROUP BY site_no
