"""Structured Streaming jobs over arriving point data."""
