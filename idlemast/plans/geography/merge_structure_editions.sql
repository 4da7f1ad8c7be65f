WITH RECURSIVE listed AS (SELECT *, if(site_owner IS NULL, NULL, split_part(site_owner, ' ', 1)) AS owner
    FROM structures),
probes AS (SELECT owner, latitude, longitude, min(src_order) AS spot FROM listed GROUP BY ALL),
targets AS (FROM probes),
links AS MATERIALIZED (
    SELECT probe.spot AS a, target.spot AS b FROM ${all_distances} WHERE probe.owner = target.owner
           AND distance <= 0.02),
reach(spot, other) AS (SELECT a, b FROM links UNION SELECT spot, b FROM reach JOIN links ON a = other)
SELECT src_order, owner, coalesce(least_spot, src_order) AS entity_order,
       count(*) OVER (PARTITION BY entity_order) AS listings
FROM listed
LEFT JOIN probes USING (owner, latitude, longitude)
LEFT JOIN (SELECT spot, min(other) AS least_spot FROM reach GROUP BY spot) USING (spot)
