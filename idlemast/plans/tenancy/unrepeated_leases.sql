FROM ${first_lease_rows} UNION ALL FROM leases WHERE lease_id IS NULL
