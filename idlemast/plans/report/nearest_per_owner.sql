SELECT site_no, split_part(site_owner, ' ', 1) AS owner, src_order, site_owner, neighbor_name, distance,
       count(*) OVER (PARTITION BY site_no, owner) AS listings
FROM neighbors
WHERE site_no IS NOT NULL AND site_owner IS NOT NULL AND NOT isnan(distance)
QUALIFY row_number() OVER (PARTITION BY site_no, owner ORDER BY distance, src_order) = 1
