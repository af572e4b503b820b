"""Star schema tables, full and incremental loads, and acceptance checks."""
