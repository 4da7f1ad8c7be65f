WITH held AS (
    SELECT site_no, coalesce(tenant, '(none)') AS name, monthly_rent AS rent,
           count(DISTINCT name) OVER (PARTITION BY site_no) = 1 AS sole
    FROM ${unrepeated_leases} WHERE is_active = 'Yes' AND site_no IS NOT NULL)
SELECT name AS tenant, count(DISTINCT site_no) AS towers, count(DISTINCT site_no) FILTER (sole) AS sole_towers,
       coalesce(sum(rent), 0) AS monthly_rent, coalesce(sum(rent) FILTER (sole), 0) AS sole_monthly_rent
FROM held
GROUP BY name
