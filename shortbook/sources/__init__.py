"""Readers for the source feeds: Parquet tables, downloaded CSV files and JSON API call logs."""
