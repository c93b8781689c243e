"""Structured Streaming jobs over the message queue, the landing folder and the deliveries."""
