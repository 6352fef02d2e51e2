"""Reusable DataFrame transformations: enrichment, data quality, reports and algorithms."""
