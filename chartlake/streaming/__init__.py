"""Structured Streaming jobs: exactly-once ingest of landed files and running
views over chart rows as they land."""
