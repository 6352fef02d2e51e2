"""Data quality reports: profiling, rejected rows, duplicates and reconciliation."""
