"""Structured Streaming jobs over panel deliveries and run weights."""
