"""Structured Streaming jobs that keep the warehouse current as the feed arrives."""
