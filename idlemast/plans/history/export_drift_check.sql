WITH site_rows AS (
    FROM past_sites WHERE export_date < DATE '2024-09-13'
    UNION ALL BY NAME SELECT *, DATE '2024-09-13' AS export_date FROM sites),
lease_rows AS (
    FROM past_leases WHERE export_date < DATE '2024-09-13'
    UNION ALL BY NAME SELECT *, DATE '2024-09-13' AS export_date FROM leases),
profiled(table_name, names) AS (VALUES
    ('sites', ['site_no', 'status_of_progress', 'site_cluster_name', 'date_start', 'othvr_date', 'display_on_web']),
    ('leases', ['lease_id', 'site_no', 'is_active', 'commencement_date', 'termination_date'])),
exports AS (
    SELECT 'sites' AS table_name, export_date,
           [site_no, status_of_progress, site_cluster_name, strftime(date_start, '%Y-%m'),
            strftime(othvr_date, '%Y-%m'), display_on_web] AS cells
    FROM site_rows
    UNION ALL
    SELECT 'leases', export_date,
           [lease_id::VARCHAR, site_no, is_active, strftime(commencement_date, '%Y-%m'),
            strftime(termination_date, '%Y-%m')]
    FROM lease_rows),
cells AS (
    SELECT table_name, export_date, unnest(names) AS column_name, unnest(cells) AS cell
    FROM exports JOIN profiled USING (table_name)),
grid AS (SELECT table_name, as_of, previous_as_of, unnest(names) AS column_name FROM profiled, ${report_dates}),
counts AS (
    SELECT g.table_name, as_of, previous_as_of, g.column_name, cell,
           count(*) FILTER (export_date = as_of) AS held, count(*) FILTER (export_date = previous_as_of) AS had
    FROM grid g LEFT JOIN cells USING (table_name, column_name)
    GROUP BY ALL),
shares AS (
    SELECT *, (sum(held) OVER export)::BIGINT AS row_count, (sum(had) OVER export)::BIGINT AS earlier_rows
    FROM counts WINDOW export AS (PARTITION BY table_name, as_of, column_name))
SELECT table_name, as_of AS export_date, column_name, row_count,
       coalesce(sum(held) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) FILTER (held > 0) AS distinct_values,
       if(previous_as_of IS NULL, NULL, count(cell) FILTER (held > 0 AND had = 0)) AS new_values,
       if(previous_as_of IS NULL, NULL, count(cell) FILTER (held = 0 AND had > 0)) AS lost_values,
       sum(abs(held / nullif(row_count, 0) - had / nullif(earlier_rows, 0))) / 2 AS shift,
       if(previous_as_of IS NULL, NULL,
          shift IS NULL OR shift > 0.04 + 1e-12 OR 25 * abs(row_count - earlier_rows) > earlier_rows) AS alert
FROM shares
GROUP BY table_name, as_of, previous_as_of, column_name, row_count, earlier_rows
