"""Structured Streaming jobs: continuous cleaning and running aggregates."""
