"""Triggered Structured Streaming jobs that process all available data, then stop."""
