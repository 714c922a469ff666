"""Structured Streaming jobs that keep annual feed aggregates current while
landed rows arrive."""
