"""Streaming jobs: continuous ingest, hourly counts, GNSS alerts and risk scoring."""
