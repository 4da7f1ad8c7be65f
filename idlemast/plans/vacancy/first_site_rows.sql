SELECT * FROM sites WHERE src_order IN (SELECT min(src_order) FROM sites WHERE site_no IS NOT NULL GROUP BY site_no)
