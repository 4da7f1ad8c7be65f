WITH finished AS (
    SELECT created_at, moment::DATE - created_at::DATE AS elapsed, if(elapsed >= 0, elapsed, NULL) AS days
    FROM ${latest_decom_project} LEFT JOIN ${project_dates} ON text = decom_date
    WHERE decom_project_status = 'Complete' AND created_at IS NOT NULL)
SELECT year(created_at)::INT AS created_year, count(*) AS projects, count(days) AS timed_projects,
       avg(days) AS mean_days,
       list(days ORDER BY days NULLS LAST)[ceil(count(days) / 2)::INT] AS median_days,
       list(days ORDER BY days NULLS LAST)[ceil(9 * count(days) / 10)::INT] AS p90_days
FROM finished
GROUP BY 1
