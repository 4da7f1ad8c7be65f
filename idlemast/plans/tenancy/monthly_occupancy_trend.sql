WITH tower_months AS (
    SELECT site_no, coalesce(state, '(none)') AS state, date_start::DATE AS built,
           unnest(generate_series(DATE '2014-01-01', DATE '2024-09-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM ${first_site_rows})
SELECT state, month_start, count(*) AS towers, count(*) FILTER (leased) AS occupied,
       count(*) FILTER (NOT leased) / count(*) AS empty_share
FROM (SELECT *, EXISTS (FROM ${occupying_leases} l
                        WHERE l.site_no = t.site_no AND first_day <= month_start AND month_start < end_day) AS leased
      FROM tower_months t WHERE built <= month_start)
GROUP BY state, month_start
