"""Structured Streaming jobs that consume report or archive feeds."""
