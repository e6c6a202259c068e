"""Scheduled daily jobs for ingestion, alerting and retention."""
