"""End-to-end jobs composed from the operators: full and incremental loads, merges and extracts."""
