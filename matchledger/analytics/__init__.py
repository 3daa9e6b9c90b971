"""Ratings, forecasts, clusters and estimates derived from match results."""
