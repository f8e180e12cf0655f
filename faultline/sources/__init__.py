"""Declared table schemas, batch readers, ingest with quarantine, and report sinks."""
