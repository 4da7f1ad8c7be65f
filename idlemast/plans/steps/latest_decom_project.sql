SELECT site_no, src_order, created_at, decom_status, decom_project_status, decom_date
FROM decom JOIN ${parse_mixed_dates} USING (src_order)
WHERE site_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_no ORDER BY created_at DESC NULLS LAST, src_order) = 1
