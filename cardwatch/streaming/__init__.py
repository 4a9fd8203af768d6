"""Structured Streaming jobs: risk alerts, ingest, alert history and merchant totals."""
