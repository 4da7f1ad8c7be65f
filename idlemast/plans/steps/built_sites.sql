SELECT src_order, site_no, status_of_progress, site_cluster_name, date_start, othvr_date, display_on_web
FROM (FROM sites WHERE status_of_progress IS NULL UNION ALL FROM sites WHERE status_of_progress = 'Built')
