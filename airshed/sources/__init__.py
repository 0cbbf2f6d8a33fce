"""Readers and writers: tables, CSV files, store listings, ZIP archives."""
