SELECT * FROM (
    SELECT src_order, unnest([
        if(site_no IS NULL, 'no_site', NULL),
        if(is_active IS NULL OR is_active NOT IN ('Yes', 'No'), 'odd_flag', NULL),
        if(termination_date::DATE < commencement_date::DATE, 'ends_before_start', NULL),
        if(is_active = 'Yes' AND termination_date::DATE < DATE '2024-09-13', 'active_but_ended', NULL),
        if(is_active = 'No' AND commencement_date::DATE <= DATE '2024-09-13'
           AND termination_date::DATE > DATE '2024-09-13', 'inactive_but_running', NULL),
        if(is_active = 'No' AND termination_date IS NULL
           AND (commencement_date IS NULL OR commencement_date <= TIMESTAMP '2023-03-13'), 'stale_open_ended', NULL),
        if(EXISTS (FROM leases e WHERE e.lease_id = l.lease_id AND e.src_order < l.src_order), 'repeated_id', NULL)
    ]) AS issue, lease_id, site_no
    FROM leases l)
WHERE issue IS NOT NULL
