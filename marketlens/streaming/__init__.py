"""Structured Streaming versions of the bar, signal, news and exit jobs."""
