"""Structured Streaming jobs over delivered landing lines."""

__all__ = [
]
