WITH towers AS (
    SELECT coalesce(t.country, '(none)') AS c, coalesce(t.state, '(none)') AS s,
           coalesce(t.acquisition_name, '(none)') AS a, r.vacancy_status
    FROM ${towers_in_scope} t LEFT JOIN ${report_sites} r USING (site_no)),
levels(level, country, state, acquisition_name, vacancy_status) AS (
    SELECT 3, c, s, a, vacancy_status FROM towers
    UNION ALL SELECT 2, c, s, '(all)', vacancy_status FROM towers
    UNION ALL SELECT 1, c, '(all)', '(all)', vacancy_status FROM towers
    UNION ALL SELECT 0, '(all)', '(all)', '(all)', vacancy_status FROM towers)
SELECT level, country, state, acquisition_name, count(*) AS towers, count(vacancy_status) AS vacant,
       count(*) FILTER (vacancy_status = 'Always Naked') AS never_leased,
       count(vacancy_status) / count(*) AS vacancy_rate
FROM levels
GROUP BY ALL
