"""I/O for tables, incoming CSV files, job outputs and intermediate results."""
