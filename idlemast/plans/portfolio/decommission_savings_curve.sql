SELECT site_no, row_number() OVER ranking AS place, monthly_saving,
       sum(monthly_saving) OVER ranking AS cumulative_saving,
       (sum(monthly_saving) OVER ranking)::DOUBLE / (sum(monthly_saving) OVER ())::DOUBLE AS cumulative_share
FROM (SELECT site_no, -monthly_site_tcf AS monthly_saving FROM ${vacancy_report}
      WHERE open_deals = 0 AND carriers_with_need = 0 AND coalesce(att_nearby, tmo_nearby, vzw_nearby) IS NULL
        AND monthly_site_tcf < 0)
WINDOW ranking AS (ORDER BY monthly_saving DESC, site_no)
