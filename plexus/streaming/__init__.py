"""Structured Streaming jobs over the post feed and the relay lines."""
