"""Data sources and sinks: files, topics, the alert store and scratch storage."""
