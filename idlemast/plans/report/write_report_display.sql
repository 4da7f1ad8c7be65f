SELECT '09-13-24' AS report_stamp, row_number() OVER (ORDER BY r.site_no) AS row_no,
       nullif(site_no, '') AS site_no, vacancy_status,
       strftime(termination_date, '%m/%d/%Y') AS termination_date, strftime(vacant_since, '%m/%d/%Y') AS vacant_since,
       vacant_months, open_deals, tmo_deal, nullif(att_need, '') AS att_need, carriers_with_need,
       nullif(decom_date, '') AS decom_date, monthly_site_tcf_incl_cam, nullif(vzw_nearby, '') AS vzw_nearby
FROM ${vacancy_report} r
