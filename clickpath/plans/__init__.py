"""Plans: file-to-file jobs, table-level entry points and their SQL checks."""
