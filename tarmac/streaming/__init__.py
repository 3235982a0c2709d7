"""Structured Streaming sources and stateful jobs over flight lines."""
