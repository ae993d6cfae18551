"""Readers and writers: Parquet tables, JSON dumps, checklist scripts, vendor CSV and text files."""
