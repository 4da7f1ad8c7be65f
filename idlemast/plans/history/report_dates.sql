SELECT as_of, row_number() OVER (ORDER BY as_of) AS report_no, lag(as_of) OVER (ORDER BY as_of) AS previous_as_of
FROM (SELECT as_of FROM ${site_exports} UNION SELECT DATE '2024-09-13')
