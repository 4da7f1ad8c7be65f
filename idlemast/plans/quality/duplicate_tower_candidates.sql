WITH probes AS (SELECT site_no, lower(trim(site_name, ' ')) AS name, latitude, longitude FROM ${first_site_rows}),
targets AS (FROM probes),
close_pairs AS MATERIALIZED (
    SELECT probe.site_no AS site_a, target.site_no AS site_b, distance, probe.name AS a, target.name AS b
    FROM ${all_distances}
    WHERE distance <= 0.03 AND probe.site_no < target.site_no AND probe.name <> '' AND target.name <> ''),
-- DuckDB counts edits in bytes, so each pair's characters are first mapped to single bytes.
measured AS (
    SELECT *, array_to_string(list_sort(list_distinct(string_split(a || b, ''))), '') AS letters,
           array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS bytes,
           levenshtein(translate(a, letters, bytes), translate(b, letters, bytes))::INT AS name_edits
    FROM close_pairs)
SELECT site_a, site_b, distance, name_edits,
       EXISTS (FROM leases WHERE site_no = site_a AND is_active = 'Yes') AS leased_a,
       EXISTS (FROM leases WHERE site_no = site_b AND is_active = 'Yes') AS leased_b
FROM measured
WHERE name_edits <= 2 OR starts_with(a, b) OR starts_with(b, a)
