"""Structured Streaming jobs over landed listing drops and the request log."""
