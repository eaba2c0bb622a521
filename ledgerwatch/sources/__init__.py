"""Readers for tables, message topics and CSV files."""
