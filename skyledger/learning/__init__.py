"""Spark ML models for telemetry and comments."""
