SELECT site_no, open_deals FROM ${stream_open_deals}
