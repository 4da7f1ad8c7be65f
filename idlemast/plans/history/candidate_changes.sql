WITH older AS (
    SELECT s.site_no
    FROM past_sites s JOIN ${outcome_history} o ON o.as_of = s.export_date AND o.site_no = s.site_no
    WHERE s.export_date = ${previous_report_date}
      AND coalesce(s.status_of_progress, 'Built') = 'Built' AND s.site_cluster_name = s.site_no
      AND o.outcome IN ('open_ended_lease', 'no_start_date', 'reported')),
newer AS (SELECT site_no FROM ${vacant_sites})
SELECT site_no, 'New naked site' AS change FROM newer ANTI JOIN older USING (site_no)
UNION ALL
SELECT site_no, 'No longer naked' FROM older ANTI JOIN newer USING (site_no)
