"""Data quality checks. Each returns the failing rows, so an empty result means it passed."""
