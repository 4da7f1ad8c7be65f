WITH kept AS (
    FROM leases QUALIFY lease_id IS NULL OR src_order = min(src_order) OVER (PARTITION BY lease_id)),
roll AS (
    SELECT site_no, count(*) AS active_leases, sum(monthly_rent) AS lease_rent, count(monthly_rent) AS priced
    FROM kept WHERE is_active = 'Yes' GROUP BY site_no),
books AS (
    SELECT site_no, coalesce(gross_monthly_rent, 0)::DECIMAL(18, 2) AS booked_rent
    FROM financials QUALIFY src_order = min(src_order) OVER (PARTITION BY site_no)),
towers AS (
    SELECT site_no, site_no IN (SELECT site_no FROM ${report_sites}) AS reported_vacant,
           coalesce(active_leases, 0) AS active_leases, coalesce(lease_rent, 0)::DECIMAL(38, 2) AS lease_rent,
           booked_rent, coalesce(priced, 0) AS priced
    FROM (SELECT DISTINCT site_no FROM sites WHERE site_no IS NOT NULL)
    LEFT JOIN roll USING (site_no) LEFT JOIN books USING (site_no))
SELECT site_no, reported_vacant, active_leases, lease_rent, booked_rent,
       (booked_rent - lease_rent)::DECIMAL(38, 2) AS difference,
       CASE WHEN booked_rent IS NULL THEN 'no_figures'
            WHEN booked_rent > 0 AND active_leases = 0 THEN 'rent_without_lease'
            WHEN priced < active_leases THEN 'unpriced_lease'
            WHEN difference > 0.01 THEN 'overbooked'
            WHEN difference < -0.01 THEN 'underbooked'
            ELSE 'agrees' END AS outcome
FROM towers
