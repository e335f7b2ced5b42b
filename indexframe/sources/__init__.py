"""Readers for workbooks, lookups, legacy reports, download metadata and archive tables."""
