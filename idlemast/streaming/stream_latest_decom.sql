SELECT *, (SELECT count(*) FROM decom d WHERE d.site_no = p.site_no) AS projects FROM ${latest_decom_project} p
