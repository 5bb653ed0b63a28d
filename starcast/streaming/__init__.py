"""Structured Streaming jobs for incoming rating files, events and requests."""
