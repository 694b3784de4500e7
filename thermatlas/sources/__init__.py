"""Readers and writers for tables, station files, zip archives, file servers and saved results."""
