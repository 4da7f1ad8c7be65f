SELECT site_no, decom_status, decom_project_status, decom_date
FROM ${report_sites} LEFT JOIN ${latest_decom_project} USING (site_no)
