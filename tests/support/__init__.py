"""Shared test data builders, reference models and comparison helpers."""
