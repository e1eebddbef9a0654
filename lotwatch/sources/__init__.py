"""Read feeds from tables and delimited files, and persist results to tables."""
