"""Structured Streaming jobs driven by upload notifications."""
