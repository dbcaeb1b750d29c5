"""Readers and writers: declared schemas, JSON payloads, CSV exports and restart-safe tables."""
