WITH dated_sites AS ${site_exports}, dated_leases AS ${lease_exports}
FROM ${dated_outcomes}
