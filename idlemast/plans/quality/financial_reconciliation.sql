WITH checks(src_order, check_name, site_no, stated, expected) AS (
    SELECT src_order, 'monthly_site_operating_expenses', site_no, monthly_site_operating_expenses,
           monthly_ground_rent::DECIMAL(38, 2) + monitoring_expense + insurance_expense + property_tax_expense
               + utilities_expense + maintenance_expense
    FROM financials
    UNION ALL
    SELECT src_order, 'net_monthly_rent_incl_cam', site_no, net_monthly_rent_incl_cam,
           net_monthly_rent::DECIMAL(38, 2) + monthly_cam
    FROM financials
    UNION ALL
    SELECT src_order, 'monthly_site_tcf', site_no, monthly_site_tcf,
           net_monthly_rent::DECIMAL(38, 2) - monthly_site_operating_expenses
    FROM financials
    UNION ALL
    SELECT src_order, 'monthly_site_tcf_incl_cam', site_no, monthly_site_tcf_incl_cam,
           monthly_site_tcf::DECIMAL(38, 2) + monthly_cam
    FROM financials)
SELECT *, stated - expected AS difference FROM checks WHERE abs(stated - expected) > 0.01
