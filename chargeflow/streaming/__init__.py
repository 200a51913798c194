"""Structured Streaming jobs: arrival-ordered replay and exact event-time window jobs."""
