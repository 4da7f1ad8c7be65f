FROM ${open_ended_leases} WHERE is_active = 'No' AND commencement_date > TIMESTAMP '2023-03-13'
