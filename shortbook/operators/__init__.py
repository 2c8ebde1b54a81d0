"""DataFrame transformations used to build loads, streams and reports."""
