"""Persistent Parquet tables with writes that are safe to interrupt or retry."""
