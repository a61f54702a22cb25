"""Structured Streaming jobs and the polling table sync."""
