"""Structured Streaming jobs over transaction deliveries."""
