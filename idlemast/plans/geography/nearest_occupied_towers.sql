WITH probes AS (SELECT site_no, latitude, longitude FROM ${report_towers}),
targets AS (
    SELECT site_no, latitude, longitude FROM ${first_site_rows}
    WHERE site_no IN (SELECT site_no FROM leases WHERE is_active = 'Yes')),
ranked AS (
    SELECT probe.site_no, row_number() OVER (PARTITION BY probe.site_no ORDER BY distance,
           target.site_no)::INT AS place,
           target.site_no AS occupied_site_no, distance
    FROM ${all_distances})
SELECT ranked.*, gross_monthly_rent
FROM ranked LEFT JOIN ${first_financial_rows} f ON f.site_no = occupied_site_no
WHERE place <= 3
