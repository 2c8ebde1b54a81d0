"""Spark jobs for short-position disclosures and related market data."""

__version__ = "0.1.0"
