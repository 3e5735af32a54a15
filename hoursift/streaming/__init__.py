"""Structured Streaming jobs that keep an index, alerts and counts up to date."""
