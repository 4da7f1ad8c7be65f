SELECT site_no, change, coalesce(outcome, 'not_listed') AS reason
FROM (SELECT *, if(change = 'No longer naked', DATE '2024-09-13', ${previous_report_date}) AS as_of
      FROM ${vacancy_changes})
LEFT JOIN ${outcome_history} USING (as_of, site_no)
