"""Structured Streaming jobs. They use no watermarks because late events must never be dropped."""
