SELECT src_order, created_date, moment AS created_at,
       CASE WHEN coalesce(trim(created_date, ' '), '') = '' THEN 'missing'
            WHEN moment IS NULL THEN 'unreadable' ELSE 'parsed' END AS outcome
FROM decom LEFT JOIN ${project_dates} ON text = created_date
