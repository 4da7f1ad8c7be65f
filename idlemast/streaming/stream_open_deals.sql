SELECT site_no, count(*) AS open_deals,
       count(*) FILTER (carrier = 'AT&T') > 0 AS att_deal,
       count(*) FILTER (carrier = 'Dish') > 0 AS dish_deal,
       count(*) FILTER (carrier IN ('T-Mobile', 'Sprint')) > 0 AS tmo_deal,
       count(*) FILTER (carrier = 'Verizon Wireless') > 0 AS vzw_deal,
       count(*) FILTER (carrier = 'Other') > 0 AS other_deal,
       min(opened_at) AS oldest_opened_at
FROM ${deals_in_progress}
WHERE site_no IS NOT NULL
GROUP BY site_no
