"""Readers for export listings, export records, CSV folders and call tables."""
