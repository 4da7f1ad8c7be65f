SELECT * FROM ${sites_in_scope}
QUALIFY row_number() OVER (PARTITION BY site_no ORDER BY status_of_progress NULLS FIRST, src_order) = 1
