"""Reports on positions, prices and data quality."""
