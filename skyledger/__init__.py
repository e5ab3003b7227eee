"""Spark jobs that turn instrument telemetry and operator comments into an observing log."""

__version__ = "0.1.0"
