WITH terms AS ${occupying_leases}
SELECT *, coalesce(relet_on, DATE '2024-09-13') - vacant_from AS spell_days
FROM (SELECT site_no, end_day AS vacant_from,
             (SELECT min(first_day) FROM terms n
              WHERE n.site_no = e.site_no AND n.first_day > e.end_day AND n.first_day <= DATE '2024-09-13') AS relet_on
      FROM (SELECT DISTINCT site_no, end_day FROM terms WHERE end_day <= DATE '2024-09-13') e
      WHERE NOT EXISTS (FROM terms o WHERE o.site_no = e.site_no AND o.first_day <= e.end_day
          AND e.end_day < o.end_day))
