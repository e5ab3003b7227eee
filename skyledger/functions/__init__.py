"""Column expressions for UTC dates and times, JSON payloads and text."""
