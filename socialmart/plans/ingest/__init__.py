"""Ingestion of landed payloads into the four raw tables, with state for resumable loads."""
