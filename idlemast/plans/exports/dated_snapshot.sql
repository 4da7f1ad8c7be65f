WITH names AS (
    SELECT folder, file_id, file_name, unnest([
        {kind: 'sites', today: 'Site_' || account || '_20240913', fallback: 'Site_' || account || '_20240906'},
        {kind: 'leases', today: 'Tenant_' || account || '_20240913', fallback: 'Tenant_' || account || '_20240906'},
        {kind: 'deals', today: 'Leasing Project9_13_2024', fallback: 'Leasing Project9_6_2024'},
        {kind: 'decom', today: 'Project9_13_2024', fallback: 'Project9_6_2024'}], recursive := true)
    FROM export_files),
chosen AS (
    SELECT *, NOT starts_with(file_name, today) AS is_old FROM names
    WHERE (starts_with(file_name, today) OR starts_with(file_name, fallback))
      AND ends_with(file_name, if(kind IN ('sites', 'leases'), '.xlsx', '.csv'))
    QUALIFY row_number() OVER (PARTITION BY folder, kind ORDER BY is_old, file_name DESC, file_id DESC) = 1)
SELECT folder, kind, file_id, file_name, coalesce(is_old, false) AS is_fallback
FROM (SELECT DISTINCT folder, kind FROM names) LEFT JOIN chosen USING (folder, kind)
