SELECT site_no, att_deal, dish_deal, tmo_deal, vzw_deal, other_deal FROM ${stream_open_deals}
