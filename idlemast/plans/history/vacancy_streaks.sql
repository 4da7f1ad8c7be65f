WITH marks AS (
    SELECT site_no, list(report_no) AS held, min(as_of) AS first_as_of, max(as_of) AS last_as_of
    FROM ${report_backfill} JOIN ${report_dates} USING (as_of)
    GROUP BY site_no),
drawn AS (
    SELECT *, [length(run) FOR run IN string_split(
                   array_to_string([if(n IN held, 'x', ' ') FOR n IN range(1, list_max(held) + 1)], ''), ' ')
               IF run <> ''] AS runs
    FROM marks)
SELECT site_no, len(held) AS reports, first_as_of, last_as_of, len(runs) AS streaks, list_max(runs) AS longest_streak,
       if(last_as_of = DATE '2024-09-13', runs[-1], 0) AS current_streak
FROM drawn
