FROM ${cluster_heads} WHERE display_on_web IS NULL OR display_on_web <> 'Yes'
