SELECT * FROM needs WHERE src_order IN (SELECT min(src_order) FROM needs WHERE site_no IS NOT NULL GROUP BY site_no)
