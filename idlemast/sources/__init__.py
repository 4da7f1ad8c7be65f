"""Readers for tables and raw exports, and writers for results."""
