SELECT '20240913' AS request_stamp, site_no AS site_number, nullif(site_name, '') AS site_name,
       latitude, longitude, 0.5::DOUBLE AS radius
FROM ${report_towers}
