"""Structured Streaming jobs: payload ingest, weekly report refresh, chat events."""
