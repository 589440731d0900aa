"""Readers and writers: declared schemas, CSV export rules, committed tables."""
