"""End-to-end jobs that perform storage and network I/O. They run eagerly and return reports as DataFrames."""
