"""Time-based and relationship analysis of leases, deals and clusters."""
