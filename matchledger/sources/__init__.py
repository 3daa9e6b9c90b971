"""Data sources and sinks: input tables, documents, the warehouse and scratch storage."""
