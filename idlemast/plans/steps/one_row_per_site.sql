SELECT src_order, site_no, status_of_progress, site_cluster_name, date_start, othvr_date, display_on_web
FROM ${first_site_rows}
