"""Readers for the stored tables, raw CSV exports and broker records."""
