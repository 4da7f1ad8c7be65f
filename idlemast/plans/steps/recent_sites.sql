FROM ${cluster_heads} WHERE date_start > TIMESTAMP '2023-03-13'
