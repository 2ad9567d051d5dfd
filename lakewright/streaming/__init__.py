"""Structured Streaming jobs. Each stores its checkpoint in its table directory to keep the two in sync."""
