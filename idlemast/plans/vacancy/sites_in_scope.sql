SELECT * FROM sites
WHERE (status_of_progress IS NULL OR status_of_progress = 'Built') AND site_cluster_name = site_no
