"""Batch jobs that compose transformations and stage or commit their output."""
