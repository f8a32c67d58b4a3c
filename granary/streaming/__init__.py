"""Structured Streaming jobs that keep the warehouse current between batch loads."""
