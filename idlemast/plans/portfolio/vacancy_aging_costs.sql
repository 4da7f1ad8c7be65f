SELECT vacancy_status,
       CASE WHEN vacant_days < 0 THEN 'future' WHEN vacant_days <= 364 THEN 'under_1y'
            WHEN vacant_days <= 1094 THEN '1y_to_3y' WHEN vacant_days <= 1824 THEN '3y_to_5y'
            ELSE '5y_plus' END AS age_band,
       count(*) AS towers, count(monthly_site_operating_expenses) AS costed_towers,
       coalesce(sum(monthly_site_operating_expenses), 0) AS monthly_expenses,
       coalesce(sum(monthly_ground_rent), 0) AS monthly_ground_rent,
       coalesce(sum(monthly_site_tcf), 0) AS monthly_tcf,
       coalesce(sum(monthly_site_operating_expenses * greatest(vacant_months, 0)), 0) AS cost_to_date
FROM ${report_sites} JOIN ${with_financials} USING (site_no)
GROUP BY 1, 2
