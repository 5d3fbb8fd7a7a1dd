"""Readers and writers: Parquet tables, CSV zones, keyed record files, JSON results."""
