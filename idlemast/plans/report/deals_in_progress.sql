SELECT * FROM deals WHERE deal_status IS NULL OR deal_status NOT IN ('Fully Executed', 'Dead Deal')
