WITH closed AS (
    SELECT CASE d.carrier WHEN 'AT&T' THEN 'att' WHEN 'Verizon Wireless' THEN 'vzw' ELSE 'tmo' END AS code,
           CASE code WHEN 'att' THEN att_need WHEN 'vzw' THEN vzw_need ELSE tmo_need END AS need,
           (deal_status = 'Fully Executed')::INT AS won, avg(won) OVER (PARTITION BY code) AS carrier_rate
    FROM deals d LEFT JOIN ${first_need_rows} USING (site_no)
    WHERE deal_status IN ('Fully Executed', 'Dead Deal')
        AND d.carrier IN ('AT&T', 'T-Mobile', 'Sprint', 'Verizon Wireless'))
SELECT code AS carrier,
       CASE WHEN need IS NULL THEN 'unscored' WHEN regexp_matches(need, 'High Need|New Coverage') THEN 'need'
            ELSE 'no_need' END AS need_class,
       count(*) AS closed_deals, sum(won)::BIGINT AS won_deals, avg(won) AS win_rate,
       avg(won) / nullif(max(carrier_rate), 0) AS lift
FROM closed
GROUP BY 1, 2
