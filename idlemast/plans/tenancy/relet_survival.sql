WITH spells AS MATERIALIZED ${vacancy_spells}
SELECT *, product(1 - relets / at_risk) OVER (ORDER BY spell_days) AS still_vacant
FROM (SELECT spell_days, (SELECT count(*) FROM spells o WHERE o.spell_days >= s.spell_days) AS at_risk,
    count(*) AS relets
      FROM spells s WHERE relet_on IS NOT NULL GROUP BY spell_days)
