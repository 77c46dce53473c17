"""Structured Streaming jobs over landed drops of raw rating lines."""
