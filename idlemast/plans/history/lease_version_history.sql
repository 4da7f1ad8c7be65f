WITH dates AS (
    SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS before, lead(as_of) OVER (ORDER BY as_of) AS after
    FROM (SELECT as_of FROM ${lease_exports} UNION SELECT DATE '2024-09-13')),
seen AS (
    SELECT *, to_json((site_no, is_active, commencement_date, termination_date)) AS state
    FROM ${lease_sightings} JOIN dates USING (as_of)),
starts AS (
    SELECT *, row_number() OVER (PARTITION BY lease_id ORDER BY as_of) AS version FROM seen s
    WHERE NOT EXISTS (FROM seen p WHERE p.lease_id = s.lease_id AND p.as_of = s.before AND p.state = s.state)),
ends AS (
    SELECT *, row_number() OVER (PARTITION BY lease_id ORDER BY as_of) AS version FROM seen s
    WHERE NOT EXISTS (FROM seen n WHERE n.lease_id = s.lease_id AND n.as_of = s.after AND n.state = s.state))
SELECT lease_id, version, s.as_of AS valid_from, e.after AS valid_to,
       s.site_no, s.is_active, s.commencement_date, s.termination_date
FROM starts s JOIN ends e USING (lease_id, version)
