"""Geospatial jobs for towers and carrier structures."""
