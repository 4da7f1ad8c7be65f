WITH RECURSIVE known AS MATERIALIZED ${first_lease_rows},
chains(lease_id, origin, links) AS (
    SELECT lease_id, lease_id, 0::BIGINT FROM known k
    WHERE renews_lease_id = lease_id OR NOT EXISTS (FROM known p WHERE p.lease_id = k.renews_lease_id)
    UNION ALL
    SELECT k.lease_id, origin, links + 1 FROM known k JOIN chains c ON k.renews_lease_id = c.lease_id
    WHERE k.renews_lease_id <> k.lease_id)
SELECT origin AS origin_lease_id, o.site_no, o.tenant, count(*) AS chain_leases, max(links) AS renewals,
       min(m.commencement_date) AS started_at,
       if(count(m.termination_date) = count(*), max(m.termination_date), NULL) AS ended_at,
       count(*) FILTER (m.is_active = 'Yes') > 0 AS is_current
FROM chains JOIN known m USING (lease_id) JOIN known o ON o.lease_id = origin
GROUP BY 1, 2, 3
