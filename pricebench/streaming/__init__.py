"""Structured Streaming jobs over landed observations and records."""
