WITH history AS MATERIALIZED ${report_backfill},
dates AS ${report_dates},
additions AS (
    SELECT as_of, site_no FROM dates d JOIN history h USING (as_of)
    WHERE NOT EXISTS (FROM history p WHERE p.as_of = d.previous_as_of AND p.site_no = h.site_no)),
removals AS (
    SELECT d.as_of FROM dates d JOIN history p ON p.as_of = d.previous_as_of
    WHERE NOT EXISTS (FROM history h WHERE h.as_of = d.as_of AND h.site_no = p.site_no)),
returns AS (FROM additions a WHERE EXISTS (FROM history p WHERE p.site_no = a.site_no AND p.as_of < a.as_of))
SELECT as_of, previous_as_of,
       (SELECT count(*) FROM history x WHERE x.as_of = d.previous_as_of) AS opening,
       (SELECT count(*) FROM additions x WHERE x.as_of = d.as_of) AS added,
       (SELECT count(*) FROM removals x WHERE x.as_of = d.as_of) AS removed,
       (SELECT count(*) FROM returns x WHERE x.as_of = d.as_of) AS returned,
       (SELECT count(*) FROM history x WHERE x.as_of = d.as_of) AS closing
FROM dates d
