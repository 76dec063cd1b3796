"""Structured Streaming over the landing table."""
