SELECT max(export_date) FROM past_sites WHERE export_date < DATE '2024-09-13'
