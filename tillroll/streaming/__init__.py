"""Structured Streaming over order-event topics."""
