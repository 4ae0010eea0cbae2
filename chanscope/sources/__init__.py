"""Readers: stored tables, message documents and CSV files, listings and channel lists."""
