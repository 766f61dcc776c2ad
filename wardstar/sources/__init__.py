"""I/O for declared tables, CSV files, source configs and job progress."""
