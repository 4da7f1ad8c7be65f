WITH reasons AS ${exclusion_reasons},
steps(step, rule) AS (
    VALUES (1, 'not_built'), (2, 'not_cluster_head'), (3, 'active_lease'), (4, 'pending_lease'),
           (5, 'recent_with_lease'), (6, 'unmarketable'), (7, 'recent_notice'), (8, 'open_ended_lease'),
           (9, 'no_start_date'))
SELECT *, ((SELECT count(*) FROM reasons) - sum(removed) OVER (ORDER BY step))::BIGINT AS remaining
FROM (SELECT step, rule, (SELECT count(*) FROM reasons WHERE outcome = rule) AS removed FROM steps)
