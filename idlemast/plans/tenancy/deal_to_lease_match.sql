SELECT d.src_order AS deal_order, d.site_no, d.carrier, l.src_order AS lease_order,
       l.commencement_date::DATE - d.closed_at::DATE AS lag_days
FROM deals d
LEFT JOIN leases l ON l.site_no = d.site_no AND l.tenant = d.carrier
                  AND l.commencement_date::DATE BETWEEN d.closed_at::DATE AND d.closed_at::DATE + 365
WHERE d.deal_status = 'Fully Executed'
QUALIFY row_number() OVER (PARTITION BY d.src_order ORDER BY l.commencement_date, l.src_order) = 1
