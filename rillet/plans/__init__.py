"""Batch queries and whole batch jobs over a folder of tables."""
