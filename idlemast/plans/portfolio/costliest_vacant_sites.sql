WITH costed AS (
    SELECT *, coalesce(state, '(none)') AS region,
           [monthly_ground_rent, monitoring_expense, insurance_expense, property_tax_expense, utilities_expense,
            maintenance_expense] AS lines
    FROM ${report_sites} JOIN ${with_financials} USING (site_no)
    WHERE monthly_site_operating_expenses IS NOT NULL)
SELECT region AS state,
       row_number() OVER (PARTITION BY region ORDER BY monthly_site_operating_expenses DESC, site_no)::INT AS place,
       site_no, monthly_site_operating_expenses, vacant_months,
       if(list_max(lines) IS NULL, NULL,
          ['monthly_ground_rent', 'monitoring_expense', 'insurance_expense', 'property_tax_expense',
              'utilities_expense',
           'maintenance_expense'][list_position(lines, list_max(lines))]) AS largest_expense
FROM costed
QUALIFY place <= 10
