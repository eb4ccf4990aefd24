"""Structured Streaming jobs over landed statuses, feed messages and text files."""
