"""Data quality audits of the input tables."""
