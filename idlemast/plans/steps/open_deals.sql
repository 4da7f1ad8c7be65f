SELECT src_order, site_no, deal_status, carrier FROM ${deals_in_progress}
