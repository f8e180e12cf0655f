"""Structured Streaming jobs: continuous reports, alarm state, ingest and late-row quarantine."""
