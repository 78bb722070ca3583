"""Structured Streaming jobs that keep audits, balances and counts current as rows arrive."""
