"""Warehouse tables: schemas, constraints and Parquet storage."""
