"""Structured Streaming jobs that keep the order aggregates current as lines arrive."""
