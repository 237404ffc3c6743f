"""Structured Streaming jobs that keep the cleaned tables and correlations current."""
