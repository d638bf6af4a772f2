"""Readers and writers for tables, delimited files, logs and streams."""
