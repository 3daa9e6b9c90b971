"""Structured Streaming jobs that consume a landing folder or the run log."""
