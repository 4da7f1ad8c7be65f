SELECT * FROM financials
WHERE src_order IN (SELECT min(src_order) FROM financials WHERE site_no IS NOT NULL GROUP BY site_no)
