"""A Spark warehouse for league results: ingestion, standings, data quality checks and reports."""
