FROM ${built_sites} WHERE site_cluster_name = site_no
