WITH RECURSIVE towers AS (SELECT site_no, site_cluster_name AS parent FROM ${first_site_rows}),
below(site_no, head, depth) AS (
    SELECT site_no, if(parent = site_no, site_no, NULL), 0::BIGINT FROM towers t
    WHERE parent = site_no OR NOT EXISTS (FROM towers p WHERE p.site_no = t.parent)
    UNION ALL
    SELECT t.site_no, head, depth + 1 FROM towers t JOIN below b ON t.parent = b.site_no WHERE t.parent <> t.site_no)
SELECT site_no, CASE WHEN head IS NOT NULL THEN 'rooted' WHEN b.depth IS NULL THEN 'cycle'
       ELSE 'dangling' END AS outcome,
       head AS root_site_no, if(head IS NULL, NULL, b.depth) AS depth
FROM towers LEFT JOIN below b USING (site_no)
