"""Data quality checks on the topic: malformed payloads, message loss, latency and clock skew."""
