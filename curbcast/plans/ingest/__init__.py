"""Ingest raw requests, fetched pages and weather responses into published extracts."""
