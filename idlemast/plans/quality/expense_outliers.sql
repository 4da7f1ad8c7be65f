WITH amounts AS (
    SELECT site_no, expense, structure_type, amount,
           row_number() OVER (PARTITION BY expense, structure_type ORDER BY amount) AS place,
           count(*) OVER (PARTITION BY expense, structure_type) AS n
    FROM (SELECT structure_type, f.* FROM ${first_site_rows} JOIN ${first_financial_rows} f USING (site_no))
    UNPIVOT (amount FOR expense IN (monthly_ground_rent, monitoring_expense, insurance_expense, property_tax_expense,
                                    utilities_expense, maintenance_expense)))
SELECT site_no, expense, structure_type, amount,
       max(if(place = ceil(n / 4), amount, NULL)) OVER peers AS q1,
       max(if(place = ceil(3 * n / 4), amount, NULL)) OVER peers AS q3
FROM amounts
WINDOW peers AS (PARTITION BY expense, structure_type)
QUALIFY amount > q3 + 3 * (q3::DECIMAL(30, 2) - q1)
