"""Streaming jobs that ingest new files and update stored tables with exactly-once semantics."""
