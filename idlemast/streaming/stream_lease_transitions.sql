WITH states AS (
    SELECT DISTINCT update_id, lease_id, changed_at,
           CASE WHEN op = 'delete' THEN 'absent' WHEN u.is_active = 'Yes' THEN 'active' ELSE 'inactive' END AS to_state,
           CASE WHEN l.src_order IS NULL THEN 'absent' WHEN l.is_active = 'Yes' THEN 'active'
               ELSE 'inactive' END AS opening
    FROM lease_updates u LEFT JOIN ${first_lease_rows} l USING (lease_id)
    WHERE received_at <= changed_at + INTERVAL 168 HOUR)
SELECT update_id, lease_id, changed_at,
       coalesce(lag(to_state) OVER (PARTITION BY lease_id ORDER BY changed_at, update_id), opening) AS from_state,
       to_state
FROM states
QUALIFY from_state <> to_state
