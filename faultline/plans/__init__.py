"""Report plans built from the operators: snapshots, history rollups, audits, monitoring, messages."""
