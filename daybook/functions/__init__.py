"""Column-level helpers: file names, prices, keys and message records."""
