"""Continuous appends of arriving rows with Structured Streaming."""
