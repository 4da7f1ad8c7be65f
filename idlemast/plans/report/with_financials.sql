SELECT site_no, f.* EXCLUDE (src_order, site_no)
FROM ${report_sites} LEFT JOIN ${first_financial_rows} f USING (site_no)
