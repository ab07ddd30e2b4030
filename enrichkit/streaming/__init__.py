"""Structured Streaming jobs that keep the lookup and current-flights tables up to date."""
