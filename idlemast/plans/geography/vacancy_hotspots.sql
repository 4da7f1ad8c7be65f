WITH cells AS (
    SELECT floor(latitude * 32)::INT AS cell_row, (floor(longitude * 32)::INT + 11520) % 11520 AS cell_col,
           count(*) AS towers, count(*) FILTER (site_no IN (SELECT site_no FROM ${report_sites})) AS vacant
    FROM ${towers_in_scope}
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY 1, 2)
SELECT c.*, sum(n.towers)::BIGINT AS area_towers, sum(n.vacant)::BIGINT AS area_vacant,
       sum(n.vacant) / sum(n.towers) AS area_rate
FROM cells c JOIN cells n ON abs(c.cell_row - n.cell_row) <= 1 AND abs(c.cell_col - n.cell_col) IN (0, 1, 11519)
GROUP BY ALL
