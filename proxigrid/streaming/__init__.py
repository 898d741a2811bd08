"""Structured Streaming over landed point-file deliveries: loading, live counts, daily volume and pair merges."""
