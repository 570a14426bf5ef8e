"""Structured Streaming jobs that keep stored tables up to date and can be stopped safely at any point."""
