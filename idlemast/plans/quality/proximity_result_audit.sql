SELECT site_no, carrier,
       CASE WHEN NOT EXISTS (FROM neighbors n WHERE n.site_no = names.site_no) THEN 'not_searched'
            WHEN stored_name IS NULL THEN 'missing' WHEN live_name IS NULL THEN 'gone' ELSE 'different' END AS finding,
       stored_name, live_name
FROM (SELECT site_no, unnest(['att', 'tmo', 'vzw']) AS carrier,
             unnest([s.att_nearby, s.tmo_nearby, s.vzw_nearby]) AS stored_name,
             unnest([l.att_nearby, l.tmo_nearby, l.vzw_nearby]) AS live_name
      FROM ${with_nearby_carriers} s JOIN ${nearby_carriers_live} l USING (site_no)) names
WHERE stored_name IS DISTINCT FROM live_name
