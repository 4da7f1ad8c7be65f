WITH names AS (
    SELECT folder, file_id, file_name, unnest([
        {kind: 'financials', stem: 'data', ending: 'xlsx'},
        {kind: 'neighbors', stem: 'CMAResult', ending: 'xlsx'},
        {kind: 'needs', stem: 'Carrier Need', ending: 'csv'}], recursive := true)
    FROM export_files),
chosen AS (
    SELECT *, ('0' || regexp_extract(file_name, '[0-9]+'))::BIGINT AS version,
           count(*) OVER (PARTITION BY folder, kind) AS files
    FROM names
    WHERE regexp_full_match(file_name, stem || '( ?\([0-9]{1,9}\))?\.' || ending)
    QUALIFY row_number() OVER (PARTITION BY folder, kind ORDER BY version DESC, file_name DESC, file_id DESC) = 1)
SELECT folder, kind, file_id, file_name, version, coalesce(files, 0) AS candidates
FROM (SELECT DISTINCT folder, kind FROM names) LEFT JOIN chosen USING (folder, kind)
