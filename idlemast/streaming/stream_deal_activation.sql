SELECT d.src_order AS deal_order, d.site_no, d.carrier, d.closed_at, u.update_id, u.changed_at AS confirmed_at
FROM deals d JOIN lease_updates u ON u.site_no = d.site_no AND u.tenant = d.carrier
WHERE d.deal_status = 'Fully Executed' AND u.op <> 'delete' AND u.is_active = 'Yes'
  AND u.changed_at BETWEEN d.closed_at AND d.closed_at + INTERVAL 180 DAY
QUALIFY row_number() OVER (PARTITION BY d.src_order ORDER BY u.changed_at, u.update_id) = 1
