WITH RECURSIVE probes AS MATERIALIZED (SELECT site_no, latitude, longitude FROM ${report_towers}),
targets AS (FROM probes),
links AS MATERIALIZED (SELECT probe.site_no AS a, target.site_no AS b FROM ${all_distances} WHERE distance <= 0.5),
reach(site_no, other) AS (
    SELECT site_no, site_no FROM probes UNION SELECT site_no, b FROM reach JOIN links ON a = other)
SELECT site_no, group_site_no, count(*) OVER bundle AS group_size,
       coalesce(sum(monthly_site_operating_expenses) OVER bundle, 0) AS group_expenses
FROM (SELECT site_no, min(other) AS group_site_no FROM reach GROUP BY site_no)
LEFT JOIN ${first_financial_rows} USING (site_no)
WINDOW bundle AS (PARTITION BY group_site_no)
