-- A lookback of n months has the cutoff that 18 months have on a day 18 - n months later.
WITH choices AS (
    SELECT n::INT AS lookback_months, (DATE '2024-09-13' + to_months(18 - n::INT))::DATE AS as_of FROM range(37) t(n)),
dated_sites AS (FROM sites, choices),
dated_leases AS (FROM leases, choices)
SELECT lookback_months, count(*) FILTER (outcome = 'reported') AS vacant
FROM choices LEFT JOIN ${dated_outcomes} USING (as_of)
GROUP BY lookback_months
