"""Structured Streaming jobs over arriving meter readings."""
