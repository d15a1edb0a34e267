"""Data sources and sinks: files, catalog tables, topics and scratch storage."""
