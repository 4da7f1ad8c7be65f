SELECT r.site_no, count(d.src_order) AS open_deals,
       count(*) FILTER (carrier = 'AT&T') > 0 AS att_deal,
       count(*) FILTER (carrier = 'Dish') > 0 AS dish_deal,
       count(*) FILTER (carrier IN ('T-Mobile', 'Sprint')) > 0 AS tmo_deal,
       count(*) FILTER (carrier = 'Verizon Wireless') > 0 AS vzw_deal,
       count(*) FILTER (carrier = 'Other') > 0 AS other_deal
FROM ${report_sites} r LEFT JOIN ${deals_in_progress} d ON d.site_no = r.site_no
GROUP BY r.site_no
