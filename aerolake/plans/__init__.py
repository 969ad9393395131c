"""Jobs: read tables from a folder, run operators and write results."""
