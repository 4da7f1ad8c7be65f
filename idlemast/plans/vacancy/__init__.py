"""Vacant towers, their vacancy durations, and exclusion reasons for all other towers."""
