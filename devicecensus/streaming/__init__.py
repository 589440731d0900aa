"""Structured Streaming jobs over arriving export files and the event feed."""
