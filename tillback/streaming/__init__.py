"""Structured Streaming jobs over the change feed, the send log and the orders."""
