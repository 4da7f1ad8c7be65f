WITH owned AS (
    SELECT * FROM sites
    WHERE site_status = 'Active' AND site_category = 'Tower' AND site_class = 'Owned'
      AND country IN ('Canada', 'United States'))
SELECT site_no, src_order, country, vacancy_status, vacant_since, vacant_days
FROM (WITH sites AS (FROM owned) FROM ${report_towers})
