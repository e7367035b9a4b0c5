"""Readers for the Parquet tables, the CSV exports and the campus uploads."""
