"""Data sources and sinks: files, databases, job outputs and scratch storage."""
