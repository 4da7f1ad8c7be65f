SELECT year(date_start)::INT AS start_year, coalesce(project_type, '(none)') AS project_type, count(*) AS towers,
       count(*) FILTER (wait <= 0) AS leased_at_start, count(*) FILTER (wait BETWEEN 1 AND 365) AS within_1y,
       count(*) FILTER (wait BETWEEN 366 AND 1095) AS within_3y, count(*) FILTER (wait > 1095) AS later,
       count(*) FILTER (wait IS NULL) AS never
FROM (SELECT *, (SELECT min(commencement_date::DATE) FROM leases l
                 WHERE l.site_no = t.site_no AND commencement_date::DATE <= DATE '2024-09-13')
                     - date_start::DATE AS wait
      FROM ${first_site_rows} t WHERE date_start::DATE <= DATE '2024-09-13')
GROUP BY 1, 2
