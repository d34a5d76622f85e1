"""Structured Streaming upkeep of current readings, rollups and upload ingest."""
