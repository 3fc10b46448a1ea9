"""Structured Streaming jobs over the tire reading feed."""
