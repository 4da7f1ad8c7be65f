WITH offers AS (
    SELECT site_no, monthly_site_operating_expenses, unnest(['att', 'tmo', 'vzw']) AS carrier,
           coalesce(regexp_matches(unnest([att_need, tmo_need, vzw_need]), 'High Need|New Coverage'),
               false) AS has_need,
           unnest([att_nearby, tmo_nearby, vzw_nearby]) AS nearby_name,
           unnest([att_deal, tmo_deal, vzw_deal]) AS has_deal
    FROM ${vacancy_report})
SELECT carrier, site_no, CASE WHEN has_need AND nearby_name IS NOT NULL THEN 1 WHEN has_need THEN 2 ELSE 3 END AS tier,
       row_number() OVER (PARTITION BY carrier ORDER BY tier, monthly_site_operating_expenses DESC NULLS LAST, site_no)
           AS place,
       has_need, nearby_name, monthly_site_operating_expenses
FROM offers
WHERE NOT has_deal AND (has_need OR nearby_name IS NOT NULL)
