"""Streaming jobs that consume the customer update feed and maintain their outputs incrementally."""
