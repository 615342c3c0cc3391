"""Structured Streaming jobs that keep a stored table up to date and can be stopped safely at any time."""
