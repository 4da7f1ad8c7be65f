"""Ingest raw download folders into validated tables and publish reports from them."""
