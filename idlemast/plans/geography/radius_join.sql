WITH probes AS (SELECT site_no, latitude, longitude FROM ${report_towers}), targets AS (FROM structures)
SELECT probe.site_no, target.src_order AS structure_order, target.site_owner, target.neighbor_name, distance
FROM ${all_distances}
WHERE distance <= 0.5
