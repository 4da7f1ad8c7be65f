WITH rows AS (
    SELECT table_name, site_no, src_order, json_merge_patch(body, '{"src_order": null}') AS body
    FROM (SELECT 'sites' AS table_name, site_no, src_order, to_json(t) AS body FROM sites t
          UNION ALL SELECT 'needs', site_no, src_order, to_json(t) FROM needs t
          UNION ALL SELECT 'financials', site_no, src_order, to_json(t) FROM financials t)
    WHERE site_no IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY table_name, site_no) > 1),
conflicts AS (
    SELECT table_name, site_no, name FROM (SELECT *, unnest(json_keys(body)) AS name FROM rows)
    GROUP BY ALL HAVING count(DISTINCT json_extract(body, name)::VARCHAR) > 1)
SELECT table_name, site_no, count(*) AS row_count, count(DISTINCT body) AS distinct_rows,
       min(src_order) AS first_src_order,
       (SELECT string_agg(name, ',' ORDER BY name) FROM conflicts c
        WHERE c.table_name = r.table_name AND c.site_no = r.site_no) AS conflicting_columns
FROM rows r
GROUP BY table_name, site_no
