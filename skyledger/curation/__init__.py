"""Validating, loading, merging and publishing events."""
