SELECT site_no, att_tlup, att_need, tmo_tlup, tmo_need, vzw_tlup, vzw_need,
       len([need FOR need IN [att_need, tmo_need, vzw_need] IF regexp_matches(need, 'High Need|New Coverage')])
           AS carriers_with_need
FROM ${report_sites} LEFT JOIN ${first_need_rows} USING (site_no)
