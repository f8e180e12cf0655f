"""Column expressions shared by every report: time windows, plant calendar, tag parsing."""
