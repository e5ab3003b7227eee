"""Readers for the raw tables and for the JSON-lines files that relays send."""
