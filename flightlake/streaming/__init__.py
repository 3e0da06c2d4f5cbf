"""Structured Streaming jobs: feed scoring and running prediction summaries."""
