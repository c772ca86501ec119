"""Structured Streaming jobs: booking ingest and upserts, support-log ingest, batch validation and churn alerts."""
