"""Readers and writers: record tables, the raw zone, API payload parsers."""
