SELECT site_no, min(as_of) OVER tower AS first_seen, max(as_of) OVER tower AS last_seen,
       count(DISTINCT as_of) OVER tower AS exports_seen,
       EXISTS (FROM sites s WHERE s.site_no = e.site_no) AS is_current,
       status_of_progress, site_cluster_name, date_start, othvr_date, display_on_web
FROM ${site_exports} e
WHERE site_no IS NOT NULL
WINDOW tower AS (PARTITION BY site_no)
QUALIFY row_number() OVER (PARTITION BY site_no ORDER BY as_of DESC, src_order) = 1
