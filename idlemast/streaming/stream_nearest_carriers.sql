SELECT site_no, split_part(site_owner, ' ', 1) AS owner, structure_order, neighbor_name, distance,
       count(*) OVER (PARTITION BY site_no, owner) AS listings
FROM ${radius_join}
WHERE owner IN ('ATT', 'T-Mobile', 'Verizon')
QUALIFY row_number() OVER (PARTITION BY site_no, owner ORDER BY distance, structure_order) = 1
