"""Batch jobs: the nightly bronze, silver and gold run, backfills and development samples."""
