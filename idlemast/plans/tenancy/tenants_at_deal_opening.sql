WITH terms AS (FROM ${occupying_leases} SEMI JOIN ${unrepeated_leases} USING (src_order))
SELECT d.src_order AS deal_order, d.site_no,
       count(*) FILTER (first_day <= opened_at::DATE AND opened_at::DATE < end_day) AS running_leases,
       if(running_leases = 0, min(if(end_day <= opened_at::DATE, opened_at::DATE - end_day, NULL)), NULL) AS empty_days
FROM deals d LEFT JOIN terms t ON t.site_no = d.site_no
WHERE d.site_no IS NOT NULL AND opened_at IS NOT NULL
GROUP BY 1, 2
