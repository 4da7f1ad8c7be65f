FROM ${cluster_heads} WHERE othvr_date > TIMESTAMP '2023-03-13'
