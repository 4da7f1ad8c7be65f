WITH removals AS (
    SELECT site_no, restored_at::DATE AS restored_on, total_cost FROM decom_costs
    WHERE site_no IS NOT NULL AND total_cost > 0
    QUALIFY row_number() OVER (PARTITION BY site_no ORDER BY restored_at DESC NULLS LAST, src_order) = 1)
SELECT site_no, restored_on, total_cost, -monthly_site_tcf AS monthly_saving,
       if(restored_on > DATE '2024-09-13', 0, (DATE '2024-09-13' - restored_on) // 30) AS months_since,
       (monthly_saving::DECIMAL(30, 2) * months_since::INT - total_cost)::DECIMAL(38, 2) AS net_saving,
       if(monthly_saving > 0, ((100 * total_cost)::HUGEINT - 1) // (100 * monthly_saving)::HUGEINT + 1, NULL)::BIGINT
           AS payback_months
FROM removals LEFT JOIN ${first_financial_rows} USING (site_no)
