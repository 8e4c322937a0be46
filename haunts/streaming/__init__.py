"""Structured Streaming jobs fed by arriving save rows."""
