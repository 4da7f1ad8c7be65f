WITH used AS (
    SELECT 'leases' AS table_name, site_no FROM leases UNION ALL SELECT 'deals', site_no FROM deals
    UNION ALL SELECT 'needs', site_no FROM needs UNION ALL SELECT 'decom', site_no FROM decom
    UNION ALL SELECT 'financials', site_no FROM financials UNION ALL SELECT 'neighbors', site_no FROM neighbors)
SELECT table_name, site_no, count(*) AS orphan_rows,
       (SELECT min(s.site_no) FROM sites s
        WHERE translate(trim(s.site_no, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            = translate(trim(u.site_no, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))
           AS suggested_site_no
FROM used u ANTI JOIN sites USING (site_no)
WHERE site_no IS NOT NULL
GROUP BY table_name, site_no
