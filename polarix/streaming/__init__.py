"""Structured Streaming jobs over the incoming review messages."""
