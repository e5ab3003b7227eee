"""Observing logs and the analyses built on them. Every function maps DataFrames to a DataFrame."""
