SELECT * FROM (
    SELECT site_no, date_start, latitude, longitude, acquisition_name, site_status, site_category, site_class,
           country, state, city, structure_type, height_feet,
           vacancy_status, termination_date, vacant_since, vacant_months, vacant_years
    FROM ${report_towers})
JOIN ${with_open_deals} USING (site_no)
JOIN ${with_carrier_need} USING (site_no)
JOIN ${with_decommissioning} USING (site_no)
JOIN ${with_financials} USING (site_no)
JOIN ${with_nearby_carriers} USING (site_no)
