SELECT * FROM leases WHERE src_order IN (SELECT min(src_order) FROM leases WHERE lease_id IS NOT NULL GROUP BY lease_id)
