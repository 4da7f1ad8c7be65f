SELECT * FROM ${lease_exports}
WHERE lease_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY as_of, lease_id ORDER BY src_order) = 1
